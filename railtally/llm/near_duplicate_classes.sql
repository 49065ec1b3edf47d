-- Every two documents that share a shingle are compared, so this suits small corpora only.
WITH RECURSIVE words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           CASE WHEN len(words) = 0 THEN []
                ELSE list_distinct(list_transform(
                    range(1, greatest(len(words) - 3, 2)), lambda n: array_to_string(words[n:n + 4], ' ')
                ))
           END AS shingles
    FROM words
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id,
       len(shingles) AS n_shingles,
       (SELECT min(other_id) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id
FROM sets
