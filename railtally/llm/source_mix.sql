-- The sizes. Targets and what is taken follow from an iteration and a seeded draw.
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
)
