-- Delays per hour of arrival and channel.
SELECT date_trunc('hour', indexed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    coalesce(nullif(channel, ''), 'UNKNOWN') AS channel,
    count(*) AS n_rows,
    count(*) - count(delay) AS n_untimed,
    count(*) FILTER (delay < 0) AS n_future,
    count(*) FILTER (delay > 30) AS n_late,
    count(*) FILTER (delay > 86400) AS n_expired,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(indexed_at) - epoch_us(event_ts)) / 1e6 AS delay FROM transfers)
GROUP BY ALL
