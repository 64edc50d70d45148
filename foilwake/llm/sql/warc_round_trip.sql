WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), records AS (
    SELECT *, strlen(payload) >= 100 AND page_id IS DISTINCT FROM first_id AS repeats FROM payloads
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    CASE WHEN repeats THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN repeats THEN first_id END AS refers_to
FROM records
