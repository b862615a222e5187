-- What archiving the pages and reading them back must give, stated without any archive.
WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        regexp_replace(coalesce(url, 'about:blank'), '[\x00-\x20\x7F]', '%20', 'g') AS target_uri
    FROM pages
), originals AS (
    SELECT
        *,
        CASE WHEN strlen(payload) >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id)
        END AS refers_to
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to,
    nullif(target_uri, '') AS target_uri,
    nullif(regexp_extract(target_uri, '^[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*)', 1), '') AS request_host,
    200 AS http_status
FROM originals
