SELECT * FROM series_points
WHERE isfinite(value)
QUALIFY row_number() OVER (
    PARTITION BY measurement, boat, race_number, opponent, point_time, field ORDER BY write_id DESC
) = 1
