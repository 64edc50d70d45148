WITH headers AS (
    SELECT file_path, coalesce(names, []) AS names, {{wire_order}} AS declared
    FROM (SELECT DISTINCT file_path FROM boat_log_lines)
    LEFT JOIN (SELECT file_path, names FROM ({{log_lines}}) WHERE row_index < 0) USING (file_path)
), candidates AS (
    SELECT *, unnest(list_distinct(names || declared)) AS column_name FROM headers
)
SELECT file_path, 'missing' AS difference, column_name FROM candidates WHERE column_name NOT IN names
UNION ALL SELECT file_path, 'undeclared', column_name FROM candidates WHERE column_name NOT IN declared
UNION ALL SELECT file_path, 'repeated', column_name FROM candidates
    WHERE len(list_filter(names, lambda name: name = column_name)) > 1
UNION ALL SELECT file_path, 'reordered', NULL FROM headers
    WHERE list_filter(names, lambda name, place: name IN declared AND place = list_position(names, name))
        <> list_filter(declared, lambda name: name IN names)
