-- Pressures at least 12 below the highest of the six hours before, in series with gaps of at most six hours.
WITH known AS (
  SELECT city_id, datetime_unix AS t, pressure FROM logged_history WHERE city_id IS NOT NULL AND datetime_unix IS NOT NULL AND pressure IS NOT NULL
), falls AS (
  SELECT *, max(pressure) OVER (PARTITION BY city_id ORDER BY t RANGE BETWEEN 21600 PRECEDING AND 1 PRECEDING) - pressure AS fall FROM known
), starts AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY city_id ORDER BY t) > 21600, true) AS starts FROM falls WHERE fall >= 12
), series AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY city_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM starts
)
SELECT city_id, to_timestamp(min(t)) AT TIME ZONE 'UTC' AS started_at, to_timestamp(max(t)) AT TIME ZONE 'UTC' AS ended_at, count(*) AS warnings, max(fall) AS deepest_fall
FROM series GROUP BY city_id, n
