WITH baskets AS (
    SELECT *, count(DISTINCT train_id) OVER () AS trains,
           count(*) OVER (PARTITION BY place) / trains AS share
    FROM (
        SELECT DISTINCT train_id, loc_stanox AS place
        FROM movements
        WHERE variation_status = 'LATE' AND train_id NOT IN ('', '0000000000') AND loc_stanox <> ''
    )
),
pairs AS (
    SELECT train_id, a.trains, [a.place, b.place] AS locations, a.share * b.share AS expected
    FROM baskets AS a JOIN baskets AS b USING (train_id)
    WHERE a.place < b.place
),
triples AS (
    SELECT train_id, pairs.trains, list_append(locations, place), expected * share
    FROM pairs JOIN baskets USING (train_id)
    WHERE locations[2] < place
)
SELECT locations, count(*) AS train_count, count(*) / trains / expected AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY locations, trains, expected
HAVING count(*) >= 3 AND 200 * count(*) >= trains
