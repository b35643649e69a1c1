-- Revision counts by state per job plan.
WITH j AS (
  SELECT jobplanid, upper(rtrim(jpnum)) AS jpnum, upper(rtrim(status)) AS status FROM jobplan
), l AS (SELECT DISTINCT jobplanid FROM joblabor WHERE jobplanid IS NOT NULL)
SELECT jpnum, count(*) AS revisions,
       count(*) FILTER (WHERE status = 'ACTIVE') AS active_revisions,
       count(*) FILTER (WHERE status IS NULL) AS null_status,
       count(*) FILTER (WHERE status = 'ACTIVE' AND l.jobplanid IS NULL) AS active_without_labour,
       count(*) FILTER (WHERE status = 'ACTIVE') > 1 AS multiple_active,
       count(*) FILTER (WHERE status = 'ACTIVE') = 0 AS no_active
FROM j LEFT JOIN l USING (jobplanid)
GROUP BY jpnum
