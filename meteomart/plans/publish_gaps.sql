-- City-days of published cities (whole-hour offset 2..12) up to the last
-- published day whose history rows are not all in the facts.
with h as (
  select o.observation_id, o.city_id,
         cast(to_timestamp(o.datetime_unix + c.timezone) at time zone 'UTC' as date) as date_local
  from stored_observations o(observation_id)
  join stored_cities c on c.city_id = o.city_id
  where (case when c.timezone < 0 then -((-c.timezone) // 3600) else c.timezone // 3600 end) between 2 and 12
), f as (select distinct observation_id from stored_facts s(observation_id))
select h.city_id::bigint as city_id, h.date_local,
       count(*)::bigint as observations,
       count(*) filter (where f.observation_id is null)::bigint as missing,
       count(*) filter (where f.observation_id is null) = count(*) as whole_day
from h left join f on f.observation_id = h.observation_id
where h.date_local <= date '2024-03-01'
group by h.city_id, h.date_local
having count(*) filter (where f.observation_id is null) > 0
