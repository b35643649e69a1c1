-- Planned hours per occurrence of each active schedule against its mean actual hours.
WITH lines AS (
  SELECT l.jobplanid, upper(rtrim(l.craft)) AS craft, sum(l.quantity) AS total_qty
  FROM joblabor l GROUP BY 1, 2
), crews AS (
  SELECT upper(rtrim(j.jpnum)) AS jpnum, sum(x.total_qty) AS labor_qty
  FROM lines x JOIN jobplan j ON j.jobplanid = x.jobplanid
  WHERE upper(rtrim(j.status)) = 'ACTIVE'
  GROUP BY 1
), t AS (
  SELECT upper(rtrim(refwo)) AS refwo, sum(regularhrs + ot15 + ot20 + ot25) AS total_hrs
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
), a AS (
  SELECT pmnum, CASE WHEN orders > 0 THEN CAST(sign(units) * ((2 * abs(units) + orders) // (2 * orders)) AS DECIMAL(38,0)) / 10000 END::DECIMAL(18,4) AS avg_actual_hrs
  FROM g
), s AS (
  SELECT upper(rtrim(p.pmnum)) AS pmnum, upper(rtrim(p.jpnum)) AS jpnum,
         CAST(CAST(c.labor_qty AS DECIMAL(19,4)) * p.estdur AS DECIMAL(38,4)) AS planned_hrs
  FROM pm p LEFT JOIN crews c ON c.jpnum = upper(rtrim(p.jpnum))
  WHERE upper(rtrim(p.status)) = 'ACTIVE'
)
SELECT s.pmnum, s.jpnum, s.planned_hrs, a.avg_actual_hrs,
       CAST(a.avg_actual_hrs - s.planned_hrs AS DECIMAL(38,4)) AS variance_hrs,
       CASE WHEN s.planned_hrs <> 0 THEN CAST(a.avg_actual_hrs AS DOUBLE) / CAST(s.planned_hrs AS DOUBLE) END AS ratio
FROM s LEFT JOIN a ON a.pmnum = s.pmnum
