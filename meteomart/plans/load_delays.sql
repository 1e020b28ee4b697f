-- Delays in whole seconds, rounded down.
WITH delays AS (
  SELECT (to_timestamp(datetime_unix) AT TIME ZONE 'UTC')::date AS date_utc, floor(epoch_us(loaded_at) / 1000000.0)::bigint - datetime_unix AS delay
  FROM logged_history WHERE loaded_at IS NOT NULL AND datetime_unix IS NOT NULL
)
SELECT date_utc, count(*) AS observations, count(*) FILTER (delay <= 3600) AS within_hour, count(*) FILTER (delay <= 86400) AS within_day,
  quantile_disc(delay, 0.5) AS median_seconds, max(delay) AS slowest_seconds
FROM delays GROUP BY date_utc
