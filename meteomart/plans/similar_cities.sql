-- The three cities whose day means correlate most with each city's own.
WITH days AS (
  SELECT city_id, datetime_unix // 86400 AS day, sum(temperature)::double / count(*) AS mean FROM logged_history
  WHERE city_id IS NOT NULL AND datetime_unix IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.city_id, b.city_id AS similar_city_id, round(corr(a.mean, b.mean), 12) AS correlation, count(*) AS days
  FROM days a JOIN days b ON a.day = b.day AND a.city_id <> b.city_id GROUP BY ALL
  HAVING count(*) >= 10 AND min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean)
)
SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY correlation DESC, similar_city_id) AS rank, similar_city_id, correlation, days
FROM pairs QUALIFY rank <= 3
