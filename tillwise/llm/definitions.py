"""DuckDB SQL definitions of the corpus reports that can be expressed entirely in SQL."""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents
)
WINDOW same AS (PARTITION BY normalised)
"""

WARC_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS last_id
    FROM pages
)
"""
