SELECT topic, time_bucket(INTERVAL 5 MINUTE, ingest_time) AS window_start, count(*) AS messages,
    count(point_time) AS accepted, count(*) FILTER (too_large) AS too_large,
    count(*) FILTER (body IS NULL AND too_large IS NOT TRUE) AS not_an_object,
    count(body) - count(point_time) AS no_timestamp
FROM ({{opened_results}})
GROUP BY ALL
