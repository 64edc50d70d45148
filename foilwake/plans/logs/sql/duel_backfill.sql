WITH ordered AS (
    SELECT *, date_trunc('second', event_time) AS window_start,
        row_number() OVER (ORDER BY event_time, file_path, line_no) AS recency
    FROM ({{typed_logs}})
    WHERE {{valid_position}} AND event_time IS NOT NULL
        AND boat IS NOT NULL AND race_number IS NOT NULL AND opponent IS NOT NULL
)
SELECT {{duel_columns}} FROM ordered GROUP BY boat, race_number, opponent, window_start
