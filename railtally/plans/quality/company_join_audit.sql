WITH ids AS (SELECT toc_id FROM movements UNION SELECT toc_id FROM operating_companies),
counted AS (
    SELECT toc_id,
           (SELECT count(*) FROM movements AS m WHERE m.toc_id IS NOT DISTINCT FROM ids.toc_id)
               AS movement_rows,
           (SELECT count(*) FROM operating_companies AS c
            WHERE c.toc_id IS NOT DISTINCT FROM ids.toc_id) AS company_rows,
           (SELECT count(*) FROM fact WHERE fact.toc_id IS NOT DISTINCT FROM ids.toc_id)
               AS fact_rows
    FROM ids
)
SELECT *, CASE WHEN toc_id IS NULL THEN 'null_id' WHEN company_rows = 0 THEN 'unlisted'
               WHEN company_rows > 1 THEN 'repeated' WHEN movement_rows = 0 THEN 'unused'
               ELSE 'ok' END AS finding
FROM counted
