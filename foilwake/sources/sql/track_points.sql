-- The last-sent sample of each boat, race and instant; speed is null unless it is plausible.
SELECT *, CASE WHEN speed_over_ground_value BETWEEN 0 AND 60 THEN speed_over_ground_value END AS speed
FROM ({{archive_samples}})
WHERE boat <> '' AND race_number <> '' AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY boat, race_number, event_time ORDER BY sample_id DESC) = 1
