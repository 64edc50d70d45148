WITH latest AS (
    SELECT boat, race_number, opponent, point_time, value AS leg_number
    FROM ({{current_points}})
    WHERE measurement = 'BoatvsBoat' AND field = 'leg_number' AND boat IS NOT NULL
        AND point_time >= {{as_of}} - INTERVAL 1 HOUR AND point_time < {{as_of}}
    QUALIFY row_number() OVER (PARTITION BY boat, race_number, opponent ORDER BY point_time DESC) = 1
)
SELECT *, {{leg_label}} AS leg_label FROM latest
