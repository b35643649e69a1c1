-- Periods from each schedule's next due date to the 2025-01-01 anchor period.
WITH s AS (
  SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(frequnit)) AS frequnit, frequency, nextdate
  FROM pm
  WHERE nextdate IS NOT NULL AND frequency > 0
    AND upper(rtrim(frequnit)) IN ('DAYS', 'WEEKS', 'MONTHS', 'YEARS')
)
SELECT pmnum, frequnit, frequency, nextdate,
  CAST(ceil((
    CASE frequnit
      WHEN 'DAYS' THEN date_diff('day', DATE '1970-01-01', DATE '2025-01-01')
      WHEN 'WEEKS' THEN floor((date_diff('day', DATE '1970-01-01', DATE '2025-01-01') + 4) / 7)
      WHEN 'MONTHS' THEN 2025 * 12 + 1
      ELSE 2025 END
    -
    CASE frequnit
      WHEN 'DAYS' THEN date_diff('day', DATE '1970-01-01', CAST(nextdate AS DATE))
      WHEN 'WEEKS' THEN floor((date_diff('day', DATE '1970-01-01', CAST(nextdate AS DATE)) + 4) / 7)
      WHEN 'MONTHS' THEN year(nextdate) * 12 + month(nextdate)
      ELSE year(nextdate) END
  ) / frequency) AS INTEGER) AS "offset"
FROM s
