WITH known AS (
  SELECT *, datetime_local::DATE AS day, date_trunc('month', datetime_local)::DATE AS month
  FROM logged_facts WHERE city_id IS NOT NULL AND datetime_local IS NOT NULL
), days AS (
  SELECT city_id, month, day, avg(temperature::DOUBLE) AS mean,
    coalesce(bool_or(precipitation_rain > 0), false) OR coalesce(bool_or(precipitation_snow > 0), false) AS wet
  FROM known GROUP BY ALL
), months AS (
  SELECT city_id, month, count(*) AS days, avg(mean) AS mean_temperature, count(*) FILTER (wet) AS wet_days
  FROM days GROUP BY ALL
), extremes AS (
  SELECT city_id, month, min(temperature) AS lowest, max(temperature) AS highest FROM known GROUP BY ALL
), reached AS (
  SELECT city_id, month, lowest, min(datetime_local) FILTER (temperature = lowest) AS lowest_at,
    highest, min(datetime_local) FILTER (temperature = highest) AS highest_at
  FROM known JOIN extremes USING (city_id, month) GROUP BY ALL
), ranked AS (
  SELECT city_id, month, condition_id,
    row_number() OVER (PARTITION BY city_id, month ORDER BY count(*) DESC, condition_id) AS place
  FROM known WHERE condition_id IS NOT NULL GROUP BY city_id, month, condition_id
)
SELECT m.city_id, m.month, m.days, m.mean_temperature, r.lowest, r.lowest_at, r.highest, r.highest_at, m.wet_days,
  c.condition_name AS condition
FROM months m
JOIN reached r USING (city_id, month)
LEFT JOIN ranked u ON u.city_id = m.city_id AND u.month = m.month AND u.place = 1
LEFT JOIN stored_conditions c(condition_id, condition_name) ON c.condition_id = u.condition_id
