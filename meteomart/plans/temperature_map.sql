-- Day means of all cities, weighted by the inverse square of their distance from each grid point.
WITH days AS (
  SELECT city_id, (to_timestamp(datetime_unix) AT TIME ZONE 'UTC')::date AS date_utc, sum(temperature)::double / count(*) AS mean FROM logged_history
  WHERE city_id IS NOT NULL AND datetime_unix IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
), far AS (
  SELECT date_utc, mean, x::int AS longitude, y::int AS latitude,
    6371 * acos(greatest(-1, least(1, sin(radians(y)) * sin(radians(c.latitude)) + cos(radians(y)) * cos(radians(c.latitude)) * cos(radians(x - c.longitude))))) AS km
  FROM days JOIN stored_cities c USING (city_id), range(-180, 180, 10) lon(x), range(-80, 90, 10) lat(y)
  WHERE c.longitude BETWEEN -180 AND 180 AND c.latitude BETWEEN -90 AND 90
)
SELECT date_utc, longitude, latitude, sum(mean / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS temperature, min(km) AS nearest_km
FROM far GROUP BY ALL
