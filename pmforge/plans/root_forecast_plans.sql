-- Stored occurrences paired with the root schedule's own plan row.
SELECT upper(rtrim(f.pmnum)) AS pmnum, f.forecastseqno, f.forecastdate, upper(rtrim(j.jpnum)) AS jpnum
FROM pmforecast f
JOIN pmforecastjp j
  ON upper(rtrim(j.rootancestor)) = upper(rtrim(f.pmnum))
 AND upper(rtrim(j.pmnum)) = upper(rtrim(f.pmnum))
 AND j.forecastseqno = f.forecastseqno
