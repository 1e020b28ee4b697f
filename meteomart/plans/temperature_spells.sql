-- A new spell begins where the day before has no high or lies in another class.
WITH highs AS (
  SELECT city_id, datetime_local::date AS day, max(temperature) AS high FROM logged_facts
  WHERE city_id IS NOT NULL AND datetime_local IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2
), normals AS (SELECT city_id, sum(high)::double / count(*) AS normal FROM highs GROUP BY city_id
), classed AS (
  SELECT h.*, normal, CASE WHEN high::double - normal > 2 THEN 'warm' WHEN high::double - normal < -2 THEN 'cold' ELSE 'usual' END AS kind
  FROM highs h JOIN normals USING (city_id)
), begun AS (
  SELECT *, CASE WHEN lag(day) OVER w = day - 1 AND lag(kind) OVER w = kind THEN 0 ELSE 1 END AS starts FROM classed WINDOW w AS (PARTITION BY city_id ORDER BY day)
), numbered AS (SELECT *, sum(starts) OVER (PARTITION BY city_id ORDER BY day) AS spell FROM begun)
SELECT city_id, min(day) AS first_date, kind, count(*) AS days, any_value(normal) AS normal, CASE kind WHEN 'warm' THEN max(high) ELSE min(high) END AS peak
FROM numbered WHERE kind <> 'usual' GROUP BY city_id, spell, kind HAVING count(*) >= 3
