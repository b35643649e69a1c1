-- Crafts of each plan revision ranked by total quantity, then craft, NULLs last.
WITH t AS (
  SELECT jobplanid, upper(rtrim(craft)) AS craft, CAST(sum(quantity) AS DECIMAL(28,4)) AS total_qty
  FROM joblabor GROUP BY 1, 2
)
SELECT jobplanid, craft, total_qty,
       CAST(row_number() OVER (PARTITION BY jobplanid ORDER BY total_qty DESC NULLS LAST, craft ASC NULLS LAST) AS INTEGER) AS rn
FROM t
