WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([array_to_string(words[i : i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS phrase
    FROM doc_words
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS word_no
    FROM (SELECT * FROM doc_windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS word_no FROM doc_words)
    ANTI JOIN removed USING (doc_id, word_no)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM doc_words LEFT JOIN kept USING (doc_id)
