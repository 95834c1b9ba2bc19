WITH o AS (SELECT DISTINCT * FROM food_orders), a AS (
    SELECT CASE WHEN lower(trim(City)) <> '' THEN lower(trim(City)) END AS City, count(*)::BIGINT AS total_orders,
        (count(*) FILTER (WHERE Refund_Requested))::BIGINT AS total_refunds,
        sum(Refund_Amount::DECIMAL(18,2))::DECIMAL(18,2) AS total_refund_amount,
        sum((Refund_Amount::DECIMAL(18,2) * 100)::BIGINT) AS cents
    FROM o GROUP BY 1
)
SELECT City, total_orders, total_refunds, (CASE WHEN total_orders > 0 THEN ((20000 * (total_refunds)::HUGEINT + total_orders) // (2 * total_orders))::DOUBLE / 100 END) AS refund_rate_percent, total_refund_amount,
    ((2 * cents + total_orders) // (2 * total_orders))::DOUBLE / 100 AS avg_refund_amount
FROM a ORDER BY total_refund_amount DESC, City NULLS LAST
