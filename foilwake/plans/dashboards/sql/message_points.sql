WITH tagged AS (
    SELECT message_id, body, point_time, topic = 'boat_race_data' AS duel,
        CASE WHEN duel THEN 'BoatvsBoat' ELSE 'navigazione' END AS measurement,
        CASE WHEN json_type(body, 'boat') = 'VARCHAR' THEN nullif(body->>'boat', '') END AS boat,
        CASE WHEN duel AND json_type(body, 'race_number') = 'VARCHAR' THEN nullif(body->>'race_number', '') END
            AS race_number,
        CASE WHEN duel AND json_type(body, 'opponent') = 'VARCHAR' THEN nullif(body->>'opponent', '') END AS opponent
    FROM ({{opened_results}})
    WHERE point_time IS NOT NULL
)
SELECT measurement, boat, race_number, opponent, point_time, member.key AS field,
    arg_max(TRY_CAST(member.value AS DOUBLE), message_id) AS value
FROM tagged, LATERAL json_each(body) AS member
WHERE member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(member.value AS DOUBLE))
    AND member.key <> 'boat' AND NOT (duel AND member.key IN ('race_number', 'opponent'))
GROUP BY ALL
