SELECT {{duel_columns}}
FROM (SELECT *, date_trunc('second', ingest_time) AS window_start, message_id AS recency FROM ({{boat_events}}))
WHERE {{valid_position}} AND boat IS NOT NULL AND race_number IS NOT NULL AND opponent IS NOT NULL
GROUP BY boat, race_number, opponent, window_start
