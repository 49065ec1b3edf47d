WITH entries AS (
    SELECT *, false AS is_new FROM operating_companies
    UNION ALL
    SELECT *, true FROM csv_companies
),
lists AS (
    SELECT toc_id,
           list_sort(coalesce(list(DISTINCT company_name) FILTER (NOT is_new), [])) AS old_names,
           list_sort(coalesce(list(DISTINCT company_name) FILTER (is_new), [])) AS new_names
    FROM entries
    WHERE toc_id IS NOT NULL AND company_name IS NOT NULL
    GROUP BY toc_id
)
SELECT *, CASE WHEN old_names = [] THEN 'added' WHEN new_names = [] THEN 'removed'
               ELSE 'changed' END AS change_kind,
       (SELECT count(*) FROM movements WHERE movements.toc_id = lists.toc_id) AS movement_rows
FROM lists
WHERE old_names <> new_names
