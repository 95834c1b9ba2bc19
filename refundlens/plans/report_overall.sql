WITH o AS (SELECT DISTINCT * FROM food_orders), a AS (
    SELECT count(*)::BIGINT AS total_orders, (count(*) FILTER (WHERE Refund_Requested))::BIGINT AS total_refunds,
        sum(Refund_Amount::DECIMAL(18,2))::DECIMAL(18,2) AS total_refund_amount FROM o
)
SELECT total_orders, total_refunds, (CASE WHEN total_orders > 0 THEN ((20000 * (total_refunds)::HUGEINT + total_orders) // (2 * total_orders))::DOUBLE / 100 END) AS refund_rate_percent, total_refund_amount FROM a
