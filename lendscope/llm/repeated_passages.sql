WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), phrases AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, count(repeats) OVER behind > 0 AS removed
    FROM phrases
    LEFT JOIN (SELECT phrase, count(*) AS repeats FROM phrases GROUP BY phrase HAVING repeats > 1)
        USING (phrase)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
