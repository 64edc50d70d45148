WITH counts AS (
    SELECT file_path, column_name, cell AS value, count(*) AS value_count
    FROM ({{log_cells}})
    WHERE racing AND kind = 'text'
    GROUP BY ALL
)
SELECT file_path, column_name, row_number() OVER (whole_column ORDER BY value_count DESC, value NULLS LAST) AS position,
    value, value_count, count(*) OVER whole_column AS distinct_values,
    coalesce(max(value_count) FILTER (value IS NULL) OVER whole_column, 0) AS null_count
FROM counts
WINDOW whole_column AS (PARTITION BY file_path, column_name)
QUALIFY position <= 5
