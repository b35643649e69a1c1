-- Bookings stored in more than one row.
SELECT labtransid, any_value(refwo) AS refwo, any_value(transdate) AS transdate, count(*) AS copies
FROM labtrans GROUP BY labtransid HAVING count(*) > 1
