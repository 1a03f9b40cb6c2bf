-- DuckDB: components under a Jaccard similarity of 0.9 on three-word shingles, by counting the overlap of all pairs.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start : start + 2], ' ')
        FOR start IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
    ]) AS shingles FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(other_id) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
