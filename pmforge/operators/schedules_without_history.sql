-- Active preventive schedules without a completed-work average.
WITH t AS (
  SELECT upper(rtrim(refwo)) AS refwo, sum(regularhrs + ot15 + ot20 + ot25) AS total_hrs
  FROM labtrans
  WHERE upper(rtrim(transtype)) = 'WORK' AND transdate >= TIMESTAMP '2024-01-01 00:00:00'
  GROUP BY 1
), o AS (
  SELECT upper(rtrim(wonum)) AS wonum, upper(rtrim(pmnum)) AS pmnum FROM workorder
  WHERE pmnum IS NOT NULL AND upper(rtrim(status)) IN ('COMP', 'CLOSE', 'WCLOSE')
    AND upper(rtrim(worktype)) IN ('PM', 'OP')
), with_history AS (
  SELECT DISTINCT o.pmnum FROM t JOIN o ON t.refwo = o.wonum WHERE t.total_hrs IS NOT NULL
)
SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(workgroup)) AS workgroup, frequency, upper(rtrim(frequnit)) AS frequnit
FROM pm
WHERE upper(rtrim(status)) = 'ACTIVE' AND upper(rtrim(worktype)) IN ('PM', 'OP')
  AND upper(rtrim(pmnum)) NOT IN (SELECT pmnum FROM with_history)
