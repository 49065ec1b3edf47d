WITH ranked AS (
    SELECT company_name, delay,
           100 * row_number() OVER (company ORDER BY delay) / count(*) OVER company AS covered
    FROM delays LEFT JOIN operating_companies USING (toc_id)
    WHERE delay IS NOT NULL
    WINDOW company AS (PARTITION BY company_name)
)
SELECT company_name, count(*) AS record_count, avg(delay) AS mean_delay_seconds,
       min(delay) FILTER (covered >= 50) AS p50_delay_seconds,
       min(delay) FILTER (covered >= 90) AS p90_delay_seconds,
       min(delay) FILTER (covered >= 99) AS p99_delay_seconds, max(delay) AS max_delay_seconds
FROM ranked
GROUP BY ALL
