WITH checked AS (
    SELECT *, coalesce(speed_over_ground_value BETWEEN 0 AND 60, false) AS speed_ok,
        coalesce(heading_value BETWEEN 0 AND 360, false) AS heading_ok,
        coalesce(true_wind_speed_value BETWEEN 0 AND 60, false) AS wind_ok,
        coalesce(true_wind_direction_value BETWEEN 0 AND 360, false) AS direction_ok,
        {{valid_position}} AS position_ok, race_number IS NOT NULL AND opponent IS NOT NULL AS in_race
    FROM ({{archive_samples}})
)
SELECT boat, count(*) AS samples, count(*) FILTER (event_time IS NULL) AS no_time,
    count(*) FILTER (NOT speed_ok) AS bad_speed, count(*) FILTER (NOT heading_ok) AS bad_heading,
    count(*) FILTER (NOT wind_ok) AS bad_wind_speed, count(*) FILTER (NOT direction_ok) AS bad_wind_direction,
    count(*) FILTER (NOT position_ok) AS bad_position, count(*) FILTER (NOT in_race) AS no_race,
    count(*) FILTER (NOT {{is_racing}}) AS not_racing,
    count(event_time) FILTER (boat <> '' AND speed_ok AND heading_ok AND wind_ok AND direction_ok) AS navigation_ok,
    count(boat) FILTER (position_ok AND in_race) AS duel_ok
FROM checked
GROUP BY boat
