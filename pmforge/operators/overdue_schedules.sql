-- Active schedules past due on 2026-07-01; missed periods counted one by one.
WITH s AS (
  SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(workgroup)) AS workgroup, nextdate, frequency,
    upper(rtrim(frequnit)) AS frequnit
  FROM pm
  WHERE upper(rtrim(status)) = 'ACTIVE' AND nextdate IS NOT NULL AND CAST(nextdate AS DATE) < DATE '2026-07-01'
),
k AS (
  SELECT s.pmnum, count(r.k) AS missed
  FROM s JOIN range(1, 20000) AS r(k) ON
    CASE s.frequnit
      WHEN 'DAYS' THEN s.nextdate + to_days(s.frequency * r.k)
      WHEN 'WEEKS' THEN s.nextdate + to_weeks(s.frequency * r.k)
      WHEN 'MONTHS' THEN s.nextdate + to_months(s.frequency * r.k)
      WHEN 'YEARS' THEN s.nextdate + to_years(s.frequency * r.k) END < TIMESTAMP '2026-07-01 00:00:00'
  WHERE s.frequency > 0 AND s.frequnit IN ('DAYS', 'WEEKS', 'MONTHS', 'YEARS')
  GROUP BY s.pmnum
)
SELECT s.pmnum, s.workgroup, s.nextdate,
  CAST(date_diff('day', CAST(s.nextdate AS DATE), DATE '2026-07-01') AS INTEGER) AS days_overdue,
  CAST(CASE WHEN s.frequency > 0 AND s.frequnit IN ('DAYS', 'WEEKS', 'MONTHS', 'YEARS')
            THEN coalesce(k.missed, 0) END AS INTEGER) AS periods_missed
FROM s LEFT JOIN k ON k.pmnum = s.pmnum
