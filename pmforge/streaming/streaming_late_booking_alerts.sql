-- One alert per booking entered more than seven days after the work.
SELECT DISTINCT labtransid, laborcode, refwo, transdate, enterdate,
       CAST(floor((epoch_us(enterdate) - epoch_us(transdate)) / 86400000000.0) AS INTEGER) AS days_late
FROM labtrans
WHERE epoch_us(enterdate) - epoch_us(transdate) > 604800000000
