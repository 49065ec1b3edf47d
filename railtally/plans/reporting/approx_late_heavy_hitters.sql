SELECT train_service_code, loc_stanox, count(*) AS late_estimate,
       (sum(count(*)) OVER ())::BIGINT AS late_total
FROM movements
WHERE variation_status = 'LATE' AND train_service_code <> '' AND loc_stanox <> ''
GROUP BY train_service_code, loc_stanox
QUALIFY late_estimate >= 0.001 * late_total
