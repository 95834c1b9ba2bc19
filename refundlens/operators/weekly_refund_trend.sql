WITH o AS (SELECT DISTINCT * FROM food_orders), w AS (
    SELECT date_trunc('week', coalesce(try_strptime(trim(Order_Date), '%d-%m-%Y'), try_strptime(trim(Order_Date), '%d/%m/%Y'))::DATE)::DATE AS week_start, count(*)::BIGINT AS orders,
        (count(*) FILTER (WHERE Refund_Requested))::BIGINT AS refunds,
        sum(Refund_Amount::DECIMAL(18,2))::DECIMAL(18,2) AS refund_amount
    FROM o WHERE coalesce(try_strptime(trim(Order_Date), '%d-%m-%Y'), try_strptime(trim(Order_Date), '%d/%m/%Y'))::DATE IS NOT NULL GROUP BY 1
), r AS (SELECT *, refunds::DOUBLE / orders * 100 AS refund_rate FROM w)
SELECT r.week_start, r.orders, r.refunds, r.refund_rate, r.refund_amount, r.refund_rate - p.refund_rate AS rate_change
FROM r LEFT JOIN r p ON p.week_start = r.week_start - INTERVAL 7 DAY
