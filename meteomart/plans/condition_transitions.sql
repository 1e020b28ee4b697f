-- Pairs of successive conditions, at most six hours apart.
WITH observed AS (
  SELECT city_id, datetime_unix, condition_id FROM logged_history
  WHERE city_id IS NOT NULL AND datetime_unix IS NOT NULL AND condition_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_id, datetime_unix ORDER BY observation_id) = 1
), steps AS (
  SELECT condition_id AS from_id, lead(condition_id) OVER following AS to_id, lead(datetime_unix) OVER following - datetime_unix AS seconds
  FROM observed WINDOW following AS (PARTITION BY city_id ORDER BY datetime_unix)
)
SELECT from_id AS from_condition_id, to_id AS to_condition_id, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY from_id) AS share
FROM steps WHERE seconds <= 21600 GROUP BY from_id, to_id
