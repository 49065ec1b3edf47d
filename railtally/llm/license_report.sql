-- The columns that follow from the three base phrases.
WITH words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM words
), phrases AS (
    SELECT doc_id,
           place,
           word || ' ' || lead(word) OVER in_order AS two,
           word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
    FROM numbered
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), labelled AS (
    SELECT doc_id,
           place,
           CASE WHEN two = 'cc by' THEN 'cc-by'
                WHEN three = 'general public license' THEN 'gpl'
                WHEN three = 'all rights reserved' THEN 'reserved'
           END AS label
    FROM phrases
)
SELECT words.doc_id,
       len(words.words) AS n_words,
       count(place) AS n_base,
       min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN labelled ON labelled.doc_id = words.doc_id AND label IS NOT NULL
GROUP BY words.doc_id, n_words
