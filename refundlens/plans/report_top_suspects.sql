WITH o AS (SELECT DISTINCT * FROM food_orders), per AS (
    SELECT Customer_ID, count(*)::BIGINT AS total_orders, (count(*) FILTER (WHERE Refund_Requested))::BIGINT AS total_refunds,
        sum(Refund_Amount::DECIMAL(18,2))::DECIMAL(18,2) AS total_refund_amount
    FROM o GROUP BY Customer_ID
), flagged AS (SELECT * FROM per WHERE total_orders >= 5 AND total_refunds * 100 > 30 * total_orders)
SELECT Customer_ID, total_orders, total_refunds, (CASE WHEN total_orders > 0 THEN ((20000 * (total_refunds)::HUGEINT + total_orders) // (2 * total_orders))::DOUBLE / 100 END) AS refund_rate_percent, total_refund_amount
FROM flagged ORDER BY refund_rate_percent DESC, total_refund_amount DESC, Customer_ID LIMIT 20
