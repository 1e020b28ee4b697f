-- Day means rounded half away from zero, ranked within each country and date.
WITH days AS (
  SELECT city_id, datetime_local::date AS date_local,
    (sign(sum(temperature)) * ((2 * abs(sum(temperature) * 10000)::hugeint + count(*)) // (2 * count(*))) * 0.0001)::decimal(10,4) AS mean
  FROM logged_facts WHERE temperature IS NOT NULL AND datetime_local IS NOT NULL GROUP BY 1, 2
), placed AS (
  SELECT upper(trim(c.country_code, ' ')) AS country_code, d.* FROM days d JOIN stored_cities c USING (city_id) WHERE trim(c.country_code, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country_code, date_local ORDER BY mean DESC, city_id) AS warm,
    row_number() OVER (PARTITION BY country_code, date_local ORDER BY mean, city_id) AS cold FROM placed
)
SELECT country_code, date_local, count(*) AS cities, max(city_id) FILTER (warm = 1) AS warmest_city_id, max(mean) AS highest,
  max(city_id) FILTER (cold = 1) AS coldest_city_id, min(mean) AS lowest
FROM ranked GROUP BY country_code, date_local
