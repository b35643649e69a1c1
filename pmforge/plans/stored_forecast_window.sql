-- Stored occurrences in the look-ahead window, repeats kept.
SELECT upper(rtrim(pmnum)) AS pmnum, forecastseqno, forecastdate
FROM pmforecast
WHERE forecastdate >= TIMESTAMP '2026-09-02 00:00:00' AND forecastdate < TIMESTAMP '2027-09-02 00:00:00'
