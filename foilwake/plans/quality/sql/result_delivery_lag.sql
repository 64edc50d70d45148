WITH lags AS (
    SELECT topic, ingest_time, (epoch_us(ingest_time) - epoch_us(TRY_CAST(body->>'window_end' AS TIMESTAMPTZ))) / 1e6 AS lag
    FROM ({{opened_results}})
    WHERE point_time IS NOT NULL AND regexp_full_match(body->>'window_end', {{time_pattern}})
)
SELECT topic, date_trunc('minute', ingest_time) AS window_start, count(*) AS messages,
    avg(lag) AS mean_lag, max(lag) AS max_lag, count(*) FILTER (lag > 5) AS missed_refresh
FROM lags
WHERE lag IS NOT NULL
GROUP BY ALL
