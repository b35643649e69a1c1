-- Rows failing each integrity check of the inputs.
WITH p AS (
  SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(location)) AS location, upper(rtrim(jpnum)) AS jpnum,
         upper(rtrim(parent)) AS parent, frequency, upper(rtrim(frequnit)) AS frequnit, nextdate
  FROM pm
), lt AS (SELECT *, upper(rtrim(refwo)) AS r FROM labtrans)
SELECT * FROM (
  SELECT 'pm' AS table_name, 'unknown_location' AS "check",
         count(*) FILTER (WHERE location IS NOT NULL AND location NOT IN (SELECT upper(rtrim(location)) FROM locations WHERE location IS NOT NULL)) AS failing FROM p
  UNION ALL SELECT 'pm', 'unknown_plan',
         count(*) FILTER (WHERE jpnum IS NOT NULL AND jpnum NOT IN (SELECT upper(rtrim(jpnum)) FROM jobplan WHERE jpnum IS NOT NULL)) FROM p
  UNION ALL SELECT 'pm', 'unknown_parent',
         count(*) FILTER (WHERE parent IS NOT NULL AND parent NOT IN (SELECT pmnum FROM p)) FROM p
  UNION ALL SELECT 'pm', 'bad_frequency', count(*) FILTER (WHERE frequency IS NULL OR frequency <= 0) FROM p
  UNION ALL SELECT 'pm', 'unknown_unit',
         count(*) FILTER (WHERE frequnit IS NULL OR frequnit NOT IN ('DAYS', 'WEEKS', 'MONTHS', 'YEARS')) FROM p
  UNION ALL SELECT 'pm', 'no_nextdate', count(*) FILTER (WHERE nextdate IS NULL) FROM p
  UNION ALL SELECT 'joblabor', 'unknown_revision',
         count(*) FILTER (WHERE jobplanid IS NULL OR jobplanid NOT IN (SELECT jobplanid FROM jobplan)) FROM joblabor
  UNION ALL SELECT 'pmsequence', 'bad_interval', count(*) FILTER (WHERE "interval" IS NULL OR "interval" <= 0) FROM pmsequence
  UNION ALL SELECT 'pmsequence', 'repeated_rule', (SELECT count(*) FROM pmsequence) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pmsequence))
  UNION ALL SELECT 'workorder', 'unknown_schedule',
         count(*) FILTER (WHERE pmnum IS NOT NULL AND upper(rtrim(pmnum)) NOT IN (SELECT pmnum FROM p)) FROM workorder
  UNION ALL SELECT 'labtrans', 'unknown_work_order',
         count(*) FILTER (WHERE r IS NOT NULL AND r NOT IN (SELECT upper(rtrim(wonum)) FROM workorder)) FROM lt
  UNION ALL SELECT 'labtrans', 'null_refwo', count(*) FILTER (WHERE refwo IS NULL) FROM lt
  UNION ALL SELECT 'labtrans', 'null_hours',
         count(*) FILTER (WHERE regularhrs IS NULL OR ot15 IS NULL OR ot20 IS NULL OR ot25 IS NULL) FROM lt
  UNION ALL SELECT 'labtrans', 'negative_hours', count(*) FILTER (WHERE regularhrs < 0) FROM lt
  UNION ALL SELECT 'labtrans', 'late_entry',
         count(*) FILTER (WHERE epoch_us(enterdate) - epoch_us(transdate) > 604800000000) FROM lt
  UNION ALL SELECT 'labtrans', 'repeated_row', (SELECT count(*) FROM labtrans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labtrans))
)
