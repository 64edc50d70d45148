WITH members AS (
    SELECT message_id, member.key AS field, member.type AS json_type, member.value->>'$' AS text
    FROM ({{boat_events}}), LATERAL json_each(payload) AS member
), judged AS (
    SELECT field, json_type,
        CASE
            WHEN json_type = 'NULL' THEN 'null'
            WHEN text = '' THEN 'empty'
            WHEN declared = 'numeric' AND NOT (
                regexp_full_match(text, {{number_pattern}}) AND isfinite(TRY_CAST(trim(text) AS DOUBLE))
            ) THEN 'invalid'
            WHEN declared = 'time' AND text IS NOT NULL AND NOT (
                regexp_full_match(text, {{time_pattern}}) AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL
            ) THEN 'invalid'
            WHEN json_type IS NOT NULL THEN 'valid'
        END AS outcome
    FROM ({{declared_fields}}) LEFT JOIN members USING (field)
)
SELECT field, (SELECT count(*) FROM ({{boat_events}})) - count(outcome) AS missing_count,
    count(*) FILTER (outcome = 'null') AS null_count, count(*) FILTER (outcome = 'empty') AS empty_count,
    count(*) FILTER (outcome = 'invalid') AS invalid_count, count(*) FILTER (outcome = 'valid') AS valid_count,
    count(*) FILTER (outcome = 'valid' AND json_type = 'VARCHAR') AS quoted_count
FROM judged
GROUP BY field
