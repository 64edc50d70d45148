-- Select list: turns number_* and raw_event_time from text into typed columns.
COLUMNS(lambda name: NOT regexp_matches(name, '^(number|raw)_')),
CASE WHEN regexp_full_match(COLUMNS('^number_(.*)'), {{number_pattern}})
    AND isfinite(TRY_CAST(trim(COLUMNS('^number_(.*)')) AS DOUBLE))
    THEN TRY_CAST(trim(COLUMNS('^number_(.*)')) AS DOUBLE) END AS "\1",
CASE WHEN regexp_full_match(raw_event_time, {{time_pattern}})
    THEN TRY_CAST(raw_event_time AS TIMESTAMPTZ) END AS event_time
