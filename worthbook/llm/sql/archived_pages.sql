WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT page_id, payload,
           min(page_id) OVER equal_payloads AS first_id,
           strlen(payload) >= 100
               AND row_number() OVER (equal_payloads ORDER BY page_id NULLS LAST) > 1 AS revisits
    FROM payloads
    WINDOW equal_payloads AS (PARTITION BY payload)
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha256(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_id END AS refers_to
FROM ranked
