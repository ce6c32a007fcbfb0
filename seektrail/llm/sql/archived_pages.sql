WITH captures AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id,
       payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * digit + 1, 5))::INTEGER + 1]
           FOR digit IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = first_page THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_page, page_id) AS refers_to
FROM captures
