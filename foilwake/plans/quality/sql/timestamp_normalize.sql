WITH parsed AS (
    SELECT sample_id, event_time,
        CASE WHEN regexp_full_match(timestamp_text, {{time_pattern}})
            THEN TRY_CAST(timestamp_text AS TIMESTAMPTZ) END AS text_time,
        CASE WHEN regexp_full_match(tstamp, '[0-9]+')
            THEN make_timestamptz(TRY_CAST(tstamp AS BIGINT) // 1000) END AS nanos_time,
        [epoch_us(event_time), epoch_us(text_time), epoch_us(nanos_time)] AS micros
    FROM ({{archive_samples}})
)
SELECT sample_id, text_time, nanos_time, coalesce(event_time, text_time, nanos_time) AS best_time,
    strftime(best_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_text,
    CASE WHEN list_count(micros) >= 2 THEN list_max(micros) - list_min(micros) < 1000 END AS clocks_agree
FROM parsed
