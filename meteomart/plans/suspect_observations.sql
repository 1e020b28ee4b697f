-- Each observation against the medians of the city's others within twelve hours.
WITH known AS (
  SELECT row_number() OVER () AS n, observation_id, city_id, datetime_unix, temperature FROM logged_history
  WHERE city_id IS NOT NULL AND datetime_unix IS NOT NULL AND temperature IS NOT NULL
), judged AS (
  SELECT a.n, any_value(a.observation_id) AS observation_id, any_value(a.city_id) AS city_id, any_value(a.datetime_unix) AS datetime_unix,
    any_value(a.temperature) AS temperature, median(b.temperature::double) AS expected, mad(b.temperature::double) AS spread, count(*) AS neighbours
  FROM known a JOIN known b ON a.city_id = b.city_id AND b.datetime_unix BETWEEN a.datetime_unix - 43200 AND a.datetime_unix + 43200 AND a.n <> b.n
  GROUP BY a.n
)
SELECT observation_id, city_id, datetime_unix, temperature, expected, spread FROM judged
WHERE neighbours >= 4 AND abs(temperature::double - expected) > greatest(5, 4 * spread) + 1e-7
