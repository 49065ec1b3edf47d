SELECT loc_stanox AS from_stanox, next_stanox AS to_stanox, count(*) AS run_count,
       avg(taken) AS mean_run_seconds, avg(taken - allowed) AS mean_gain_seconds,
       sum(greatest(taken - allowed, 0))::BIGINT AS lost_seconds
FROM steps
WHERE loc_stanox <> next_stanox
GROUP BY ALL
