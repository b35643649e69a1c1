-- Headcount, lead craft and ordered craft list of each plan over its active revisions.
WITH t AS (
  SELECT jobplanid, upper(rtrim(craft)) AS craft, CAST(sum(quantity) AS DECIMAL(28,4)) AS total_qty
  FROM joblabor GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY jobplanid ORDER BY total_qty DESC NULLS LAST, craft ASC NULLS LAST) AS rn
  FROM t
), a AS (
  SELECT jobplanid, upper(rtrim(jpnum)) AS jpnum FROM jobplan WHERE upper(trim(status)) = 'ACTIVE'
)
SELECT a.jpnum, CAST(sum(r.total_qty) AS DECIMAL(38,4)) AS labor_qty,
       max(CASE WHEN r.rn = 1 THEN r.craft END) AS primary_craft,
       string_agg(coalesce(r.craft, 'UNSPECIFIED'), ' | ' ORDER BY r.total_qty DESC NULLS LAST, r.craft ASC NULLS LAST) AS crafts_required
FROM r JOIN a USING (jobplanid)
GROUP BY a.jpnum
