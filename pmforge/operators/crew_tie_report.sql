-- Plan revisions whose largest craft total is shared by two or more crafts.
WITH t AS (
  SELECT jobplanid, upper(rtrim(craft)) AS craft, CAST(sum(quantity) AS DECIMAL(28,4)) AS total_qty
  FROM joblabor GROUP BY 1, 2
), top AS (SELECT jobplanid, max(total_qty) AS top_qty FROM t GROUP BY 1)
SELECT t.jobplanid, top.top_qty, count(*) AS tied,
       string_agg(coalesce(t.craft, 'UNSPECIFIED'), ' | ' ORDER BY t.craft ASC NULLS LAST) AS tied_crafts
FROM t JOIN top ON t.jobplanid = top.jobplanid AND t.total_qty = top.top_qty
GROUP BY 1, 2
HAVING count(*) >= 2
