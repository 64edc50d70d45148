-- The messages of the two result topics, with their body and time if the store accepts those.
WITH checked AS MATERIALIZED (
    SELECT *, strlen(payload) > 1000000 AS too_large,
        CASE WHEN NOT too_large AND json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END
            AS body
    FROM result_messages
    WHERE topic IN ('boat_data_navigation', 'boat_race_data')
)
SELECT *, body->>'timestamp' AS stamp,
    CASE WHEN regexp_full_match(stamp, {{time_pattern}}) AND regexp_matches(stamp, 'T.*[Z+-]')
        THEN TRY_CAST(stamp AS TIMESTAMPTZ) END AS point_time
FROM checked
