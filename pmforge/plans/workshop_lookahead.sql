-- Stored occurrences in the look-ahead window of active schedules owned by workshop groups.
WITH g AS (
  SELECT DISTINCT upper(rtrim(value)) AS v FROM alndomain
  WHERE upper(trim(domainid)) = 'NEWORG' AND lower(description) LIKE '%workshops%'
), p AS (
  SELECT * FROM pm WHERE upper(trim(status)) = 'ACTIVE' AND upper(rtrim(workgroup)) IN (SELECT v FROM g)
)
SELECT upper(rtrim(p.pmnum)) AS pm, upper(rtrim(p.facility)) AS facility, upper(rtrim(p.location)) AS location,
       p.description AS pm_description, upper(rtrim(p.workgroup)) AS workgroup, upper(rtrim(p.craft)) AS craft,
       p.frequency, upper(rtrim(p.frequnit)) AS freq_unit, upper(rtrim(j.jpnum)) AS jpnum,
       strftime(f.forecastdate, '%d/%m/%Y') AS forecast_date, p.estdur AS pm_duration_hrs,
       l.address2 AS suburb, upper(rtrim(p.pmownergroup)) AS pmownergroup
FROM p
JOIN pmforecast f ON upper(rtrim(f.pmnum)) = upper(rtrim(p.pmnum))
JOIN pmforecastjp j
  ON upper(rtrim(j.rootancestor)) = upper(rtrim(p.pmnum))
 AND upper(rtrim(j.pmnum)) = upper(rtrim(p.pmnum))
 AND j.forecastseqno = f.forecastseqno
LEFT JOIN locations l ON upper(rtrim(l.location)) = upper(rtrim(p.location))
WHERE f.forecastdate >= TIMESTAMP '2026-09-02 00:00:00' AND f.forecastdate < TIMESTAMP '2027-09-02 00:00:00'
ORDER BY workgroup NULLS FIRST, facility NULLS FIRST, craft NULLS FIRST, f.forecastdate NULLS FIRST
