WITH sides AS (
    SELECT race_number, file_boat, opponent, count(*) AS row_count, count(DISTINCT file_path) AS file_count,
        min(event_time) AS first_time, max(event_time) AS last_time
    FROM ({{typed_logs}})
    WHERE race_number IS NOT NULL AND opponent <> file_boat
    GROUP BY ALL
)
SELECT own.*, coalesce(other.row_count, 0) AS other_side_rows
FROM sides own LEFT JOIN sides other
    ON other.race_number = own.race_number AND other.file_boat = own.opponent AND other.opponent = own.file_boat
