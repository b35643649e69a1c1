-- Root, depth and chain status of every schedule by walking parent links step by step.
WITH RECURSIVE p AS (
  SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(parent)) AS parent FROM pm
), walk(start, cur, parent, steps, path) AS (
  SELECT pmnum, pmnum, parent, 0, [pmnum] FROM p
  UNION ALL
  SELECT w.start, q.pmnum, q.parent, w.steps + 1, list_append(w.path, q.pmnum)
  FROM walk w JOIN p q ON q.pmnum = w.parent
  WHERE NOT list_contains(w.path, q.pmnum)
), last_step AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY steps DESC) = 1
)
SELECT l.start AS pmnum,
       CASE WHEN l.parent IS NULL THEN l.cur END AS root_pmnum,
       CASE WHEN l.parent IS NULL THEN CAST(l.steps AS INTEGER) END AS depth,
       CASE WHEN l.parent IS NULL THEN 'OK'
            WHEN NOT EXISTS (SELECT 1 FROM p x WHERE x.pmnum = l.parent) THEN 'BROKEN'
            ELSE 'CYCLE' END AS status
FROM last_step l
