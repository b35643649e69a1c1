-- Work-time bookings on or after 2024-01-01, repeats kept, code columns in canonical form.
SELECT labtransid, upper(rtrim(refwo)) AS refwo, laborcode, upper(rtrim(craft)) AS craft,
       upper(rtrim(transtype)) AS transtype, transdate, enterdate, regularhrs, ot15, ot20, ot25
FROM labtrans
WHERE upper(rtrim(transtype)) = 'WORK' AND transdate >= TIMESTAMP '2024-01-01 00:00:00'
