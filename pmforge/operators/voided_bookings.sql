-- Work bookings since the cut-off with at least one missing hour column, per work order.
SELECT upper(rtrim(refwo)) AS refwo,
       count(*) AS voided,
       CAST(sum(coalesce(regularhrs, 0) + coalesce(ot15, 0) + coalesce(ot20, 0) + coalesce(ot25, 0)) AS DECIMAL(38,4)) AS lost_hrs
FROM labtrans
WHERE upper(rtrim(transtype)) = 'WORK'
  AND transdate >= TIMESTAMP '2024-01-01 00:00:00'
  AND (regularhrs IS NULL OR ot15 IS NULL OR ot20 IS NULL OR ot25 IS NULL)
GROUP BY 1
