WITH RECURSIVE named AS (
    SELECT * FROM reports WHERE train_id NOT IN ('', '0000000000')
),
renames AS (
    SELECT DISTINCT unnest([train_id, current_train_id]) AS one, unnest([current_train_id, train_id]) AS other
    FROM named
    WHERE current_train_id NOT IN ('', '0000000000')
),
aliases(train_id, alias) AS (
    SELECT DISTINCT train_id, train_id FROM named
    UNION
    SELECT train_id, other FROM aliases JOIN renames ON one = alias
),
journeys AS (
    SELECT * FROM named JOIN (SELECT train_id, min(alias) AS train FROM aliases GROUP BY ALL) USING (train_id)
),
announced AS (
    SELECT train, next_report_stanox AS stanox,
           max(actual_timestamp + to_minutes(
               coalesce(try_cast(regexp_extract(next_report_run_time, '^\d{1,4}$') AS INTEGER), 0)
           )) AS due_at
    FROM journeys
    WHERE next_report_stanox <> ''
    GROUP BY ALL
),
fates AS (
    SELECT stanox,
           CASE WHEN came THEN 'reported'
                WHEN due_at > (SELECT max(actual_timestamp) FROM reports) THEN 'not due'
                WHEN date_trunc('hour', due_at) NOT IN (
                    SELECT date_trunc('hour', actual_timestamp) FROM reports WHERE actual_timestamp IS NOT NULL
                ) THEN 'unloaded'
                ELSE 'missed'
           END AS fate
    FROM announced
    LEFT JOIN (SELECT DISTINCT train, loc_stanox AS stanox, true AS came FROM journeys) USING (train, stanox)
)
SELECT stanox, count(*) AS announced_trains,
       count(*) FILTER (fate = 'missed') AS missed_trains,
       count(*) FILTER (fate = 'unloaded') AS unloaded_trains,
       count(*) FILTER (fate = 'not due') AS not_due_trains,
       100 * missed_trains / nullif(announced_trains - unloaded_trains - not_due_trains, 0) AS pct_missed
FROM fates
GROUP BY stanox
