SELECT loc_stanox, count(*) AS stop_count, avg(taken) AS mean_dwell_seconds,
       list_sort(list(taken))[(count(*) + 1) // 2] AS median_dwell_seconds,
       max(taken) AS max_dwell_seconds, count(*) FILTER (taken - allowed >= 60) AS overstay_count
FROM steps
WHERE event_type = 'ARRIVAL' AND next_event_type = 'DEPARTURE' AND loc_stanox = next_stanox
GROUP BY ALL
