-- Occurrences each rebased schedule generates before the 2030-01-01 horizon.
WITH s AS (
  SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(frequnit)) AS frequnit, frequency, nextdate
  FROM pm
  WHERE nextdate IS NOT NULL AND frequency > 0
    AND upper(rtrim(frequnit)) IN ('DAYS', 'WEEKS', 'MONTHS', 'YEARS')
),
o AS (
  SELECT s.*,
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
    ) / frequency) AS INTEGER) AS off
  FROM s
),
f AS (
  SELECT o.*,
    CASE frequnit
      WHEN 'DAYS' THEN nextdate + to_days(frequency * off)
      WHEN 'WEEKS' THEN nextdate + to_weeks(frequency * off)
      WHEN 'MONTHS' THEN nextdate + to_months(frequency * off)
      ELSE nextdate + to_years(frequency * off) END AS first_date
  FROM o
)
SELECT pmnum, frequnit, frequency, first_date,
  CAST(ceil((
    CASE frequnit
      WHEN 'DAYS' THEN date_diff('day', DATE '1970-01-01', DATE '2030-01-01')
      WHEN 'WEEKS' THEN floor((date_diff('day', DATE '1970-01-01', DATE '2030-01-01') + 4) / 7)
      WHEN 'MONTHS' THEN 2030 * 12 + 1
      ELSE 2030 END
    -
    CASE frequnit
      WHEN 'DAYS' THEN date_diff('day', DATE '1970-01-01', CAST(first_date AS DATE))
      WHEN 'WEEKS' THEN floor((date_diff('day', DATE '1970-01-01', CAST(first_date AS DATE)) + 4) / 7)
      WHEN 'MONTHS' THEN year(first_date) * 12 + month(first_date)
      ELSE year(first_date) END
  ) / frequency) AS INTEGER) AS n_max
FROM f
