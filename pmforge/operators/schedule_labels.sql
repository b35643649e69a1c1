-- Strict and lenient frequency labels and short names of schedules.
SELECT upper(rtrim(pmnum)) AS pmnum,
  CAST(frequency AS VARCHAR) || ' ' || upper(rtrim(frequnit)) AS strict_label,
  coalesce(CAST(frequency AS VARCHAR), '') || ' ' || coalesce(upper(rtrim(frequnit)), '') AS lenient_label,
  CASE WHEN strpos(description, ';') > 0 THEN substr(description, 1, strpos(description, ';') - 1) END
    AS short_description
FROM pm
