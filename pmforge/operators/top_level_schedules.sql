-- Active schedules without a parent in the ten plant work groups.
SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(workgroup)) AS workgroup,
  upper(rtrim(status)) AS status, description, location, jpnum
FROM pm
WHERE parent IS NULL AND upper(rtrim(status)) = 'ACTIVE'
  AND upper(rtrim(workgroup)) IN ('WTP-NORTH', 'WTP-CENTRAL', 'WTP-SOUTH', 'WTP-FARNORTH', 'WTP-RIV',
    'WTP-MMURRAY', 'WTP-LMURRAY', 'WWTP-SOUTH', 'WWTP-CENTRAL', 'WWTP-NORTH')
