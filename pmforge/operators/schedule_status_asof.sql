-- Status of each schedule at 2026-07-01: its latest change by then, ties to the greatest status.
WITH s AS (
  SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(status)) AS status, changedate
  FROM pmstatus WHERE changedate <= TIMESTAMP '2026-07-01 00:00:00'
)
SELECT pmnum, status, changedate FROM s
QUALIFY row_number() OVER (PARTITION BY pmnum ORDER BY changedate DESC, status DESC) = 1
