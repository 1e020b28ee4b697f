-- Winds by sector of 45 degrees, the first one centred on north.
WITH placed AS (
  SELECT city_id, wind_speed, CASE WHEN wind_speed = 0 THEN 'calm' ELSE
    ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][(floor((((wind_direction % 360) + 360) % 360 + 22.5) / 45)::int % 8) + 1] END AS sector
  FROM logged_facts WHERE city_id IS NOT NULL AND wind_speed IS NOT NULL AND (wind_speed = 0 OR wind_direction IS NOT NULL)
)
SELECT city_id, sector, count(*) AS facts, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share,
  sum(wind_speed)::double / count(*) AS mean_speed, max(wind_speed) AS strongest
FROM placed GROUP BY city_id, sector
