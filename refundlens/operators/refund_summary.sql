WITH o AS (SELECT DISTINCT * FROM food_orders)
SELECT count(*)::BIGINT AS Total_Orders, (count(*) FILTER (WHERE Refund_Requested))::BIGINT AS Total_Refunds,
    avg(Refund_Requested::INT) * 100.0 AS Refund_Rate, coalesce(sum(Refund_Amount::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS Total_Refund_Amount
FROM o
