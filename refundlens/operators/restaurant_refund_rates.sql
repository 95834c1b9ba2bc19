WITH o AS (SELECT DISTINCT * FROM food_orders), per AS (
    SELECT Restaurant_ID, count(*)::BIGINT AS orders, (count(*) FILTER (WHERE Refund_Requested))::BIGINT AS refunds,
        sum(Refund_Amount::DECIMAL(18,2))::DECIMAL(18,2) AS refund_amount
    FROM o GROUP BY 1
), rr AS (
    SELECT Restaurant_ID, CASE lower(trim(Refund_Reason))
        WHEN 'late delivery' THEN 'Late Delivery' WHEN 'wrong item' THEN 'Wrong Item'
        WHEN 'missing item' THEN 'Missing Item' WHEN 'poor quality' THEN 'Poor Quality'
        WHEN 'damaged packaging' THEN 'Damaged Packaging' WHEN 'item not received' THEN 'Item Not Received' END AS reason, count(*) AS cnt FROM o WHERE Refund_Requested GROUP BY 1, 2
), top AS (
    SELECT Restaurant_ID, reason, row_number() OVER (PARTITION BY Restaurant_ID ORDER BY cnt DESC, reason) AS rn
    FROM rr WHERE reason IS NOT NULL
)
SELECT per.Restaurant_ID, orders, refunds, refunds::DOUBLE / orders * 100 AS refund_rate, refund_amount, top.reason AS top_reason
FROM per LEFT JOIN top ON top.Restaurant_ID = per.Restaurant_ID AND top.rn = 1 WHERE orders >= 20
