-- Stored root ancestors of forecast plan rows against roots found by walking parent links.
WITH RECURSIVE p AS (
  SELECT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(parent)) AS parent FROM pm
), walk(start, cur, parent, steps, path) AS (
  SELECT pmnum, pmnum, parent, 0, [pmnum] FROM p
  UNION ALL
  SELECT w.start, q.pmnum, q.parent, w.steps + 1, list_append(w.path, q.pmnum)
  FROM walk w JOIN p q ON q.pmnum = w.parent
  WHERE NOT list_contains(w.path, q.pmnum)
), roots AS (
  SELECT start AS pmnum, cur AS root FROM walk
  WHERE parent IS NULL
), stored AS (
  SELECT DISTINCT upper(rtrim(pmnum)) AS pmnum, upper(rtrim(rootancestor)) AS rootancestor FROM pmforecastjp
)
SELECT s.pmnum, s.rootancestor, r.root AS computed_root, coalesce(r.root = s.rootancestor, false) AS agrees
FROM stored s LEFT JOIN roots r ON r.pmnum = s.pmnum
