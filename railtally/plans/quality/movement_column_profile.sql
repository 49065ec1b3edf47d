WITH cells AS (
    SELECT *, true AS is_cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM reports)
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(is_cell) AS row_count, count(is_cell) - count(written) AS null_count,
       count(DISTINCT written) AS distinct_count, count(*) FILTER (written = '') AS empty_count,
       (max(length(written)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM (DESCRIBE movements) LEFT JOIN cells USING (column_name)
GROUP BY column_name
