-- Total labour quantity per plan revision and craft, repeated lines added up.
SELECT jobplanid, upper(rtrim(craft)) AS craft, CAST(sum(quantity) AS DECIMAL(28,4)) AS total_qty
FROM joblabor
GROUP BY 1, 2
