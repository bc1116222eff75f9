WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN
        string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    END AS passage
    FROM words
), judged AS (
    SELECT row_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), kept AS (
    SELECT row_id, word, place
    FROM judged
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING)
), remainders AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text FROM kept GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN remainders USING (row_id)
