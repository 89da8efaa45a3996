"""DuckDB equivalents of the queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest, if(holder > page_id, 'revisit', 'response') AS record_type,
           if(holder > page_id, holder, NULL) AS refers_to
    FROM (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
               if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload), NULL) AS holder
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

TEXT_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS word_count, generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM split
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(word_count - 4, 1)
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS MATERIALIZED (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
              FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
        JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
    ), reached AS (
        SELECT doc_id, doc_id AS node FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON node = one
    )
    SELECT doc_id, n_shingles, min(node) AS component_id, min(node) = doc_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""
