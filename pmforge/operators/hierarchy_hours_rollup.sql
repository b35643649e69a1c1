-- Members, summed duration and yearly hours per root of every chain that ends in a root.
WITH RECURSIVE p AS (
  SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(parent)) AS parent, estdur, frequency,
         upper(rtrim(frequnit)) AS frequnit,
         (CASE WHEN sunday = 1 THEN 1 ELSE 0 END) + (CASE WHEN monday = 1 THEN 1 ELSE 0 END)
         + (CASE WHEN tuesday = 1 THEN 1 ELSE 0 END) + (CASE WHEN wednesday = 1 THEN 1 ELSE 0 END)
         + (CASE WHEN thursday = 1 THEN 1 ELSE 0 END) + (CASE WHEN friday = 1 THEN 1 ELSE 0 END)
         + (CASE WHEN saturday = 1 THEN 1 ELSE 0 END) AS wd
  FROM pm
), rated AS (
  SELECT *, round(CASE
    WHEN frequnit = 'WEEKS' THEN CASE WHEN frequency <> 0 THEN 365.0 / (frequency * 7.0) END
    WHEN frequnit = 'MONTHS' THEN CASE WHEN frequency <> 0 THEN 365.0 / (frequency * 30.0) END
    WHEN frequnit = 'YEARS' THEN CASE WHEN frequency <> 0 THEN 1.0 / frequency END
    WHEN frequnit = 'DAYS' THEN wd * 52.142857
    ELSE CAST(frequency AS DOUBLE) END, 6)::DOUBLE AS per_year
  FROM p
), walk(start, cur, parent, path) AS (
  SELECT pmnum, pmnum, parent, [pmnum] FROM p
  UNION ALL
  SELECT w.start, q.pmnum, q.parent, list_append(w.path, q.pmnum)
  FROM walk w JOIN p q ON q.pmnum = w.parent
  WHERE NOT list_contains(w.path, q.pmnum)
), roots AS (
  SELECT start AS pmnum, cur AS root FROM walk WHERE parent IS NULL
)
SELECT r.root AS root_pmnum, count(*) AS members,
       CAST(sum(x.estdur) AS DECIMAL(28,4)) AS member_estdur,
       coalesce(sum(x.per_year * CAST(x.estdur AS DOUBLE)), 0.0) AS hours_per_year
FROM roots r JOIN rated x ON x.pmnum = r.pmnum
GROUP BY r.root
