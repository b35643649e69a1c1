-- Mean booked hours per completed order of each schedule, rounded half away from zero to 4 places.
WITH t AS (
  SELECT upper(rtrim(refwo)) AS refwo,
         sum(regularhrs + ot15 + ot20 + ot25) AS total_hrs
  FROM labtrans
  WHERE upper(rtrim(transtype)) = 'WORK' AND transdate >= TIMESTAMP '2024-01-01 00:00:00'
  GROUP BY 1
), o AS (
  SELECT upper(rtrim(wonum)) AS wonum, upper(rtrim(pmnum)) AS pmnum FROM workorder
  WHERE pmnum IS NOT NULL AND upper(rtrim(status)) IN ('COMP', 'CLOSE', 'WCLOSE')
    AND upper(rtrim(worktype)) IN ('PM', 'OP')
), g AS (
  SELECT o.pmnum, count(t.total_hrs) AS orders, CAST(sum(t.total_hrs) * 10000 AS HUGEINT) AS units
  FROM t JOIN o ON t.refwo = o.wonum GROUP BY o.pmnum
)
SELECT pmnum, orders,
       CASE WHEN orders > 0 THEN CAST(sign(units) * ((2 * abs(units) + orders) // (2 * orders)) AS DECIMAL(38,0)) / 10000 END::DECIMAL(18,4) AS avg_actual_hrs
FROM g
