-- Bookings whose work order is unknown, one row per booking.
SELECT DISTINCT labtransid, refwo, transdate, regularhrs
FROM labtrans l
WHERE refwo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM workorder w WHERE upper(rtrim(w.wonum)) = upper(rtrim(l.refwo)))
