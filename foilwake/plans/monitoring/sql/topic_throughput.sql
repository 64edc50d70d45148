WITH records AS (
    SELECT 'boat_data' AS topic, ingest_time, payload FROM boat_messages
    UNION ALL SELECT topic, ingest_time, payload FROM result_messages
), sized AS (
    SELECT *, coalesce(strlen(payload), 0) AS bytes,
        count(*) OVER (PARTITION BY topic, date_trunc('second', ingest_time)) AS in_second
    FROM records
)
SELECT topic, date_trunc('minute', ingest_time) AS window_start, count(*) AS messages,
    CAST(sum(bytes) AS BIGINT) AS payload_bytes, max(bytes) AS largest_bytes, count(*) / 60 AS per_second,
    max(in_second) AS peak_per_second
FROM sized
GROUP BY ALL
