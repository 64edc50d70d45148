SELECT file_path, leg, count(*) AS row_count,
    row_number() OVER (PARTITION BY file_path ORDER BY count(*) DESC, leg) AS position
FROM ({{typed_logs}})
WHERE {{is_racing}}
GROUP BY file_path, leg
