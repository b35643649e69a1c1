-- Finished PM and OP work orders raised by a schedule.
SELECT upper(rtrim(wonum)) AS wonum, upper(rtrim(pmnum)) AS pmnum, upper(rtrim(status)) AS status,
       upper(rtrim(worktype)) AS worktype, actfinish
FROM workorder
WHERE pmnum IS NOT NULL AND upper(rtrim(status)) IN ('COMP', 'CLOSE', 'WCLOSE')
  AND upper(rtrim(worktype)) IN ('PM', 'OP')
