WITH hourly AS (
    SELECT toc_id, date_trunc('hour', actual_timestamp) AS hour_start,
           count(DISTINCT train_id) AS n,
           count(DISTINCT train_id)
               FILTER (actual_timestamp >= planned_timestamp + INTERVAL 10 MINUTE) AS k
    FROM reports
    WHERE toc_id IS NOT NULL AND train_id IS NOT NULL AND actual_timestamp IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT sum(other.k) / sum(other.n) FROM hourly AS other
               WHERE other.toc_id = hourly.toc_id
                 AND other.hour_start::DATE <> hourly.hour_start::DATE) AS p
    FROM hourly
)
SELECT toc_id, hour_start, n AS train_count, k AS late_trains, p AS usual_share,
       CASE WHEN p > 0 AND p < 1 THEN if(k / n = p, 0, (k - n * p) / sqrt(n * p * (1 - p))) END
           AS z_score,
       coalesce(z_score > 3.09, false) AS is_anomaly
FROM compared
