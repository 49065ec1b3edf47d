WITH RECURSIVE renames AS (
    SELECT train_id AS a, current_train_id AS b
    FROM movements
    WHERE a NOT IN ('', '0000000000') AND b NOT IN ('', '0000000000') AND a <> b
),
links AS (SELECT a, b FROM renames UNION SELECT b, a FROM renames),
reached (train_id, member) AS (
    SELECT a, a FROM links
    UNION
    SELECT train_id, b FROM reached JOIN links ON member = a
)
SELECT train_id, min(member) AS chain_id, count(*) AS chain_size,
       bool_or(EXISTS (
           FROM movements AS m
           WHERE m.train_id = member AND variation_status IN ('LATE', 'OFF ROUTE')
       )) AS chain_disrupted
FROM reached
GROUP BY train_id
