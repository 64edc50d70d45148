WITH fixes AS (
    SELECT boat, race_number, opponent, date_trunc('second', event_time) AS window_start, x, y, leg,
        {{leg_code}} AS leg_number
    FROM ({{track_points}})
    WHERE x IS NOT NULL AND y IS NOT NULL AND leg_number BETWEEN 1 AND 9
    QUALIFY row_number() OVER (PARTITION BY boat, race_number, opponent, window_start ORDER BY event_time DESC) = 1
), pairs AS (
    SELECT race_number, a.boat AS boat_a, b.boat AS boat_b, window_start, leg_number, a.x > b.x AS side,
        CASE WHEN starts_with(a.leg, 'up') THEN a.y - b.y ELSE b.y - a.y END AS advantage
    FROM fixes a JOIN fixes b USING (race_number, window_start, leg_number)
    WHERE a.boat < b.boat AND a.opponent = b.boat AND b.opponent = a.boat
)
SELECT race_number, boat_a, boat_b, window_start, leg_number,
    CASE WHEN advantage > 0 THEN boat_a WHEN advantage < 0 THEN boat_b END AS ahead, abs(advantage) AS metres
FROM pairs
WINDOW duel AS (PARTITION BY race_number, boat_a, boat_b ORDER BY window_start)
QUALIFY side <> lag(side) OVER duel AND window_start <= lag(window_start) OVER duel + INTERVAL 2 SECOND
