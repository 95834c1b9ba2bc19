WITH o AS (SELECT DISTINCT * FROM food_orders)
SELECT (floor(Time_taken_min / 10) * 10)::BIGINT AS band_start_min, count(*)::BIGINT AS orders,
    (count(*) FILTER (WHERE Refund_Requested))::BIGINT AS refunds,
    (count(*) FILTER (WHERE Refund_Requested))::DOUBLE / count(*) * 100 AS refund_rate,
    CASE WHEN count(*) FILTER (WHERE Refund_Requested) > 0 THEN
        (count(*) FILTER (WHERE Refund_Requested AND lower(trim(Refund_Reason)) = 'late delivery'))::DOUBLE
        / (count(*) FILTER (WHERE Refund_Requested)) * 100 END AS late_delivery_share,
    avg(Customer_Rating) AS avg_rating
FROM o WHERE Time_taken_min IS NOT NULL GROUP BY 1
