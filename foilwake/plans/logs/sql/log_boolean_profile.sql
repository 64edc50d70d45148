SELECT file_path, column_name, count(*) FILTER (lower(cell) = 'true') AS true_count,
    count(*) FILTER (lower(cell) = 'false') AS false_count, count(*) FILTER (cell IS NULL) AS null_count
FROM ({{log_cells}})
WHERE racing AND kind = 'boolean'
GROUP BY ALL
