-- The non-empty lines with their cells and the names in their file's header.
WITH split AS (
    SELECT file_path, line_no, regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.csv$', '') AS file_boat,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: CASE WHEN regexp_full_match(cell, '"([^"]|"")*"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
        ) AS cells
    FROM boat_log_lines
    WHERE line_text <> ''
)
SELECT *, first_value(cells) OVER file AS names, row_number() OVER file - 2 AS row_index
FROM split
WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
