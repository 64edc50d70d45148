-- One row per line and distinct header name. The header line itself has only null cells and is not racing.
WITH named AS (
    SELECT file_path, names, CASE WHEN row_index >= 0 THEN cells END AS cells, unnest(list_distinct(names)) AS column_name
    FROM ({{log_lines}})
), valued AS (
    SELECT file_path, column_name, CAST(list_position(names, column_name) AS BIGINT) AS position,
        nullif(cells[list_position(names, column_name)], '') AS cell, nullif(cells[list_position(names, 'leg')], '') AS leg
    FROM named
)
SELECT *, {{is_racing}} AS racing,
    CASE
        WHEN count(cell) OVER whole_column = 0 THEN 'text'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(cell) AS BIGINT) IS NOT NULL)
            FILTER (cell IS NOT NULL) OVER whole_column THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, {{number_pattern}}) OR cell = 'NaN') OVER whole_column THEN 'float'
        WHEN bool_and(lower(cell) IN ('true', 'false')) OVER whole_column THEN 'boolean'
        ELSE 'text'
    END AS kind
FROM valued
WINDOW whole_column AS (PARTITION BY file_path, column_name)
