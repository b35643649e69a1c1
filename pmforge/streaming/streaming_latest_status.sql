-- Each schedule's status of its latest change, ties to the greatest status.
SELECT pmnum, status, changedate FROM (
  SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(status)) AS status, changedate,
         row_number() OVER (PARTITION BY upper(rtrim(pmnum)) ORDER BY changedate DESC, upper(rtrim(status)) DESC) AS rn
  FROM pmstatus
) WHERE rn = 1
