-- Booked work hours per work order since 2024-01-01; a NULL hour column voids a booking.
SELECT upper(rtrim(refwo)) AS refwo, count(*) AS bookings,
       CAST(sum(regularhrs + ot15 + ot20 + ot25) AS DECIMAL(38,4)) AS total_hrs
FROM labtrans
WHERE upper(rtrim(transtype)) = 'WORK' AND transdate >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1
