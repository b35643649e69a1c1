-- Schedules with every code column upper-cased and right-trimmed.
SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(parent)) AS parent, description,
  upper(rtrim(status)) AS status, upper(rtrim(worktype)) AS worktype, upper(rtrim(location)) AS location,
  upper(rtrim(facility)) AS facility, upper(rtrim(jpnum)) AS jpnum, pmcounter, frequency,
  upper(rtrim(frequnit)) AS frequnit, nextdate, firstdate, estdur,
  sunday, monday, tuesday, wednesday, thursday, friday, saturday,
  upper(rtrim(rcglsegment)) AS rcglsegment, upper(rtrim(workgroup)) AS workgroup, upper(rtrim(craft)) AS craft,
  upper(rtrim(pmownergroup)) AS pmownergroup, priority, sawtraining
FROM pm
