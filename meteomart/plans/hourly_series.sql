-- Every full hour of a city's span, with the nearest observations on either side.
WITH observed AS (
  SELECT city_id, datetime_unix AS seen, temperature::double AS t, pressure::double AS p, humidity::double AS h FROM logged_history
  WHERE city_id IS NOT NULL AND datetime_unix IS NOT NULL AND temperature IS NOT NULL AND pressure IS NOT NULL AND humidity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_id, datetime_unix ORDER BY observation_id) = 1
), hours AS (
  SELECT city_id, unnest(generate_series(ceil(min(seen) / 3600.0)::bigint, floor(max(seen) / 3600.0)::bigint)) * 3600 AS hour FROM observed GROUP BY city_id
), earlier AS (
  SELECT h.city_id, h.hour, o.seen AS at0, o.t AS t0, o.p AS p0, o.h AS h0 FROM hours h ASOF JOIN observed o ON h.city_id = o.city_id AND h.hour >= o.seen
), both_sides AS (
  SELECT e.*, o.seen AS at1, o.t AS t1, o.p AS p1, o.h AS h1 FROM earlier e ASOF JOIN observed o ON e.city_id = o.city_id AND e.hour <= o.seen
), placed AS (
  SELECT *, CASE WHEN at1 = at0 THEN 0 ELSE (hour - at0)::double / (at1 - at0) END AS part FROM both_sides
)
SELECT city_id, to_timestamp(hour) AT TIME ZONE 'UTC' AS hour_utc, t0 + part * (t1 - t0) AS temperature, p0 + part * (p1 - p0) AS pressure,
  h0 + part * (h1 - h0) AS humidity, least(hour - at0, at1 - hour) AS distance_seconds
FROM placed
