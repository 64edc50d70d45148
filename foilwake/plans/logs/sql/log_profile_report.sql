WITH sizes AS (
    SELECT file_path, CAST(sum(strlen(line_text) + 1) AS BIGINT) AS size_bytes FROM boat_log_lines GROUP BY ALL
), contents AS (
    SELECT file_path, max(len(names)) AS width, bool_or(list_contains(names, 'leg')) AS has_leg,
        count(*) FILTER (row_index >= 0) AS total, count(*) FILTER (row_index >= 0 AND {{is_racing}}) AS racing
    FROM (SELECT *, nullif(cells[list_position(names, 'leg')], '') AS leg FROM ({{log_lines}}))
    GROUP BY ALL
)
SELECT file_path, size_bytes, size_bytes / 1048576 AS size_mb, coalesce(width, 0) AS column_count,
    coalesce(total, 0) AS total_rows, coalesce(has_leg AND total > 0, false) AS ok,
    CASE WHEN ok THEN racing END AS racing_rows, total - racing_rows AS excluded_rows,
    100 * excluded_rows / total AS excluded_pct
FROM sizes LEFT JOIN contents USING (file_path)
