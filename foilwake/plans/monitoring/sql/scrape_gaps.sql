WITH scrapes AS (
    SELECT *, lead(ts) OVER (PARTITION BY job, instance ORDER BY ts) AS next_ts
    FROM (SELECT DISTINCT job, instance, ts FROM metric_samples WHERE ts <= {{as_of}})
)
SELECT job, instance, ts AS gap_start, coalesce(next_ts, {{as_of}}) AS gap_end,
    (epoch_us(gap_end) - epoch_us(ts)) / 1e6 AS seconds, next_ts IS NULL AS ongoing
FROM scrapes
WHERE "seconds" > 1.5 * CASE WHEN job = 'prometheus' THEN 15 ELSE 30 END
