WITH sides AS (
    SELECT measurement, boat, race_number, opponent, point_time, field, value AS stored, NULL AS sent
    FROM ({{current_points}})
    UNION ALL
    SELECT measurement, boat, race_number, opponent, point_time, field, NULL, value FROM ({{message_points}})
)
SELECT measurement, boat, race_number, opponent, point_time, field,
    coalesce(max(sent), max(stored)) AS value, max(stored) AS old_value,
    CASE WHEN count(sent) = 0 THEN 'kept' WHEN count(stored) = 0 THEN 'inserted' ELSE 'replaced' END AS action
FROM sides
GROUP BY ALL
