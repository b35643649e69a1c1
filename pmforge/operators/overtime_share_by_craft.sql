-- Regular and overtime hours per craft, each booking once, with the overtime share.
WITH b AS (
  SELECT DISTINCT labtransid, upper(rtrim(craft)) AS craft,
         coalesce(regularhrs, 0) AS reg,
         coalesce(ot15, 0) + coalesce(ot20, 0) + coalesce(ot25, 0) AS ot
  FROM labtrans WHERE upper(rtrim(transtype)) = 'WORK'
), s AS (
  SELECT craft, CAST(sum(reg) AS DECIMAL(38,4)) AS regular_hrs, CAST(sum(ot) AS DECIMAL(38,4)) AS overtime_hrs
  FROM b GROUP BY craft
)
SELECT craft, regular_hrs, overtime_hrs,
       CASE WHEN regular_hrs + overtime_hrs <> 0
            THEN CAST(overtime_hrs AS DOUBLE) / CAST(regular_hrs + overtime_hrs AS DOUBLE) END AS overtime_share
FROM s
