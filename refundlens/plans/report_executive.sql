WITH o AS (SELECT DISTINCT * FROM food_orders), per AS (
    SELECT Customer_ID, count(*)::BIGINT AS total_orders, (count(*) FILTER (WHERE Refund_Requested))::BIGINT AS total_refunds,
        sum(Refund_Amount::DECIMAL(18,2))::DECIMAL(18,2) AS total_refund_amount
    FROM o GROUP BY Customer_ID
), flagged AS (SELECT * FROM per WHERE total_orders >= 5 AND total_refunds * 100 > 30 * total_orders), r AS (
    SELECT *, (20000 * total_refunds::HUGEINT + total_orders) // (2 * total_orders) AS rate_h FROM flagged
)
SELECT count(*)::BIGINT AS high_risk_accounts, sum(total_refund_amount)::DECIMAL(18,2) AS fraud_exposure,
    round(sum(total_refund_amount) * 0.5, 2)::DECIMAL(18,2) AS potential_recovery,
    CASE WHEN count(*) > 0 THEN ((2 * sum(rate_h) + count(*)) // (2 * count(*)))::DOUBLE / 100 END AS avg_fraud_rate
FROM r
