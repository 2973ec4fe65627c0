"""Reference SQL for the corpus queries expressible in plain SQL, used to cross-check results in DuckDB."""

DOCUMENT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM hashed
"""

PAGE_VERDICTS_SQL = r"""
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
site (site_host, site_path, site_verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block'))
SELECT page_id, host, path, site_host || site_path AS rule,
       coalesce(site_verdict, CASE
           WHEN regexp_matches(host, '(^|[^a-z0-9])(bets|betting|casino|pills|poker|porn|spam|xxx)($|[^a-z0-9])')
             OR regexp_matches(path, '^/cgi-bin/|^/wp-admin/|\.(apk|exe)($|[^A-Za-z0-9])') THEN 'block'
           ELSE 'allow' END) AS verdict
FROM parsed
LEFT JOIN site ON ends_with('.' || host, '.' || site_host) AND starts_with(path, site_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
