-- Person records with their component.
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM circle_links
  UNION
  SELECT dst, src FROM circle_links
),
v AS (
  SELECT id FROM circle_people WHERE id IS NOT NULL
  UNION SELECT a FROM e
  UNION SELECT b FROM e
),
r(id, c) AS (
  SELECT id, id FROM v
  UNION
  SELECT e.b, r.c FROM r JOIN e ON r.id = e.a
)
,
comp AS (SELECT id, min(c) AS component FROM r GROUP BY id)
SELECT p.id, p.name, p.age, comp.component FROM circle_people p JOIN comp ON p.id = comp.id
