WITH league AS (
    SELECT actual_timestamp_utc::DATE AS actual_date, company_name, count(*) AS record_count,
           100 * count(*) FILTER (variation_status = 'ON TIME') / count(*) AS pct_on_time,
           (rank() OVER (PARTITION BY actual_date ORDER BY pct_on_time DESC))::INTEGER AS day_rank
    FROM fact
    WHERE actual_timestamp_utc IS NOT NULL AND company_name IS NOT NULL
    GROUP BY actual_date, company_name
)
SELECT today.*, yesterday.day_rank AS previous_rank
FROM league AS today
LEFT JOIN league AS yesterday
  ON yesterday.company_name = today.company_name AND yesterday.actual_date = today.actual_date - 1
