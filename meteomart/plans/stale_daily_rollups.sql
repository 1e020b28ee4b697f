-- Recompute each city-day's rollup from the stored facts (means rounded half
-- away from zero to 4 places with integer arithmetic, earliest sun times) and
-- compare with the stored rollups, null-safely.
with fm as (
  select city_id, cast(datetime_local as date) as date_local, count(*) as facts,
    (sign(sum(temperature)) * ((2 * abs(sum(temperature) * 10000)::hugeint + count(temperature)) // (2 * count(temperature))) * 0.0001)::decimal(10,4) as temperature_daily,
    (sign(sum(temperature_feels_like)) * ((2 * abs(sum(temperature_feels_like) * 10000)::hugeint + count(temperature_feels_like)) // (2 * count(temperature_feels_like))) * 0.0001)::decimal(10,4) as temperature_feels_like_daily,
    (sign(sum(temperature_min)) * ((2 * abs(sum(temperature_min) * 10000)::hugeint + count(temperature_min)) // (2 * count(temperature_min))) * 0.0001)::decimal(10,4) as temperature_min_daily,
    (sign(sum(temperature_max)) * ((2 * abs(sum(temperature_max) * 10000)::hugeint + count(temperature_max)) // (2 * count(temperature_max))) * 0.0001)::decimal(10,4) as temperature_max_daily,
    (sign(sum(pressure)) * ((2 * abs(sum(pressure) * 10000)::hugeint + count(pressure)) // (2 * count(pressure))) * 0.0001)::decimal(10,4) as pressure_daily,
    (sign(sum(pressure_sea_level)) * ((2 * abs(sum(pressure_sea_level) * 10000)::hugeint + count(pressure_sea_level)) // (2 * count(pressure_sea_level))) * 0.0001)::decimal(10,4) as pressure_sea_level_daily,
    (sign(sum(pressure_ground_level)) * ((2 * abs(sum(pressure_ground_level) * 10000)::hugeint + count(pressure_ground_level)) // (2 * count(pressure_ground_level))) * 0.0001)::decimal(10,4) as pressure_ground_level_daily,
    (sign(sum(humidity)) * ((2 * abs(sum(humidity) * 10000)::hugeint + count(humidity)) // (2 * count(humidity))) * 0.0001)::decimal(10,4) as humidity_daily,
    (sign(sum(visibility)) * ((2 * abs(sum(visibility) * 10000)::hugeint + count(visibility)) // (2 * count(visibility))) * 0.0001)::decimal(10,4) as visibility_daily,
    (sign(sum(wind_speed)) * ((2 * abs(sum(wind_speed) * 10000)::hugeint + count(wind_speed)) // (2 * count(wind_speed))) * 0.0001)::decimal(10,4) as wind_speed_daily,
    (sign(sum(wind_direction)) * ((2 * abs(sum(wind_direction) * 10000)::hugeint + count(wind_direction)) // (2 * count(wind_direction))) * 0.0001)::decimal(10,4) as wind_direction_daily,
    (sign(sum(wind_gust)) * ((2 * abs(sum(wind_gust) * 10000)::hugeint + count(wind_gust)) // (2 * count(wind_gust))) * 0.0001)::decimal(10,4) as wind_gust_daily,
    (sign(sum(cloudiness)) * ((2 * abs(sum(cloudiness) * 10000)::hugeint + count(cloudiness)) // (2 * count(cloudiness))) * 0.0001)::decimal(10,4) as cloudiness_daily,
    (sign(sum(precipitation_rain)) * ((2 * abs(sum(precipitation_rain) * 10000)::hugeint + count(precipitation_rain)) // (2 * count(precipitation_rain))) * 0.0001)::decimal(10,4) as precipitation_rain_daily,
    (sign(sum(precipitation_snow)) * ((2 * abs(sum(precipitation_snow) * 10000)::hugeint + count(precipitation_snow)) // (2 * count(precipitation_snow))) * 0.0001)::decimal(10,4) as precipitation_snow_daily,
    min(sunrise_datetime_local) as sunrise_datetime_local,
    min(sunset_datetime_local) as sunset_datetime_local
  from stored_facts group by 1, 2
), j as (
  select coalesce(fm.city_id, d.city_id) as city_id,
         coalesce(fm.date_local, d.date_local) as date_local,
         fm.facts, d.rollup_id is not null as has_stored, fm.facts is not null as has_facts,
         (fm.temperature_daily is distinct from d.temperature_daily
           or fm.temperature_feels_like_daily is distinct from d.temperature_feels_like_daily
           or fm.temperature_min_daily is distinct from d.temperature_min_daily
           or fm.temperature_max_daily is distinct from d.temperature_max_daily
           or fm.pressure_daily is distinct from d.pressure_daily
           or fm.pressure_sea_level_daily is distinct from d.pressure_sea_level_daily
           or fm.pressure_ground_level_daily is distinct from d.pressure_ground_level_daily
           or fm.humidity_daily is distinct from d.humidity_daily
           or fm.visibility_daily is distinct from d.visibility_daily
           or fm.wind_speed_daily is distinct from d.wind_speed_daily
           or fm.wind_direction_daily is distinct from d.wind_direction_daily
           or fm.wind_gust_daily is distinct from d.wind_gust_daily
           or fm.cloudiness_daily is distinct from d.cloudiness_daily
           or fm.precipitation_rain_daily is distinct from d.precipitation_rain_daily
           or fm.precipitation_snow_daily is distinct from d.precipitation_snow_daily
           or fm.sunrise_datetime_local is distinct from d.sunrise_datetime_local
           or fm.sunset_datetime_local is distinct from d.sunset_datetime_local) as differs
  from fm full outer join stored_daily d(rollup_id)
    on fm.city_id is not distinct from d.city_id and fm.date_local is not distinct from d.date_local
)
select city_id::bigint as city_id, date_local,
       case when not bool_or(has_facts) then 'orphan'
            when not bool_or(has_stored) then 'missing'
            else 'stale' end as status,
       coalesce(max(facts), 0)::bigint as facts
from j
group by city_id, date_local
having not bool_or(has_facts) or not bool_or(has_stored) or bool_or(coalesce(differs, false))
