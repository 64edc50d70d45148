WITH entries AS (
    SELECT race_number, {{leg_code}} AS leg_number, boat, min(event_time) AS entry_time
    FROM ({{track_points}})
    WHERE leg_number >= 2
    GROUP BY ALL
), marks AS (
    SELECT race_number, leg_number, boat AS leader, lead(boat) OVER mark AS chaser, entry_time,
        (epoch_us(lead(entry_time) OVER mark) - epoch_us(entry_time)) / 1e6 AS margin_seconds
    FROM entries
    WINDOW mark AS (PARTITION BY race_number, leg_number ORDER BY entry_time, boat)
    QUALIFY row_number() OVER mark = 1 AND chaser IS NOT NULL
)
SELECT *, coalesce(leader <> lag(leader) OVER (PARTITION BY race_number ORDER BY leg_number), false) AS lead_changed
FROM marks
