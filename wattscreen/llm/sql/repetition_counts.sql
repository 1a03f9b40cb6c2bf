-- DuckDB: each document's words, symbols, duplicated lines and words in repeated eight-word windows.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, start FROM texts, range(1, len(words) - 6) starts(start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start : start + 7]) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered FROM windows, range(8) steps(step) GROUP BY doc_id
), lines AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(filled) - len(list_distinct(filled)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lines LEFT JOIN repeats USING (doc_id)
