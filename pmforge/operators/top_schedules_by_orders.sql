-- The fifty schedules with the most completed preventive work orders.
WITH c AS (
  SELECT upper(rtrim(pmnum)) AS pmnum, count(*) AS orders
  FROM workorder
  WHERE pmnum IS NOT NULL
    AND upper(rtrim(status)) IN ('COMP', 'CLOSE', 'WCLOSE')
    AND upper(rtrim(worktype)) IN ('PM', 'OP')
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, pmnum ASC) AS INTEGER) AS rank, pmnum, orders
FROM c
QUALIFY rank <= 50
