WITH latest AS (
    SELECT boat, field, value FROM ({{current_points}})
    WHERE measurement = 'navigazione' AND boat IS NOT NULL
        AND point_time >= {{as_of}} - INTERVAL 1 HOUR AND point_time < {{as_of}}
    QUALIFY row_number() OVER (PARTITION BY boat, field ORDER BY point_time DESC, write_id DESC) = 1
), wide AS (
    SELECT boat,
        max(value) FILTER (field = 'avg_speed') AS avg_speed, max(value) FILTER (field = 'avg_vmg') AS avg_vmg,
        max(value) FILTER (field = 'avg_heading') AS avg_heading,
        max(value) FILTER (field = 'avg_true_wind_direction') AS avg_true_wind_direction,
        max(value) FILTER (field = 'avg_true_wind_speed') AS avg_true_wind_speed,
        max(value) FILTER (field = 'is_foiling') AS is_foiling, max(value) FILTER (field = 'leg') AS leg_number
    FROM latest
    GROUP BY boat
)
SELECT * RENAME (leg_number AS leg),
    CASE WHEN avg_speed >= 50 THEN 'red' WHEN avg_speed >= 20 THEN 'orange' WHEN avg_speed < 20 THEN 'green' END
        AS speed_band,
    CASE WHEN avg_vmg >= 30 THEN 'red' WHEN avg_vmg >= 20 THEN 'orange' WHEN avg_vmg < 20 THEN 'green' END AS vmg_band,
    CASE WHEN avg_true_wind_speed >= 20.4 THEN 'red' WHEN avg_true_wind_speed >= 16.8 THEN 'orange'
        WHEN avg_true_wind_speed < 16.8 THEN 'green' END AS wind_band,
    {{leg_label}} AS leg_label,
    CASE is_foiling WHEN 0 THEN 'Displacement' WHEN 1 THEN 'Foiling'
        WHEN floor(is_foiling) THEN printf('%.0f', is_foiling) END AS foiling_label
FROM wide
