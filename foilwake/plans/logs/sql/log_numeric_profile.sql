WITH numbers AS (
    SELECT *, CASE WHEN isfinite(TRY_CAST(trim(cell) AS DOUBLE)) THEN TRY_CAST(trim(cell) AS DOUBLE) END AS value
    FROM ({{log_cells}})
    WHERE racing AND kind IN ('integer', 'float')
)
SELECT file_path, column_name, count(value) AS value_count, count(*) - count(value) AS null_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value,
    stddev_samp(value - centre) AS std_value
FROM (SELECT *, min(value) OVER (PARTITION BY file_path, column_name) AS centre FROM numbers)
GROUP BY ALL
