WITH o AS (SELECT DISTINCT * FROM food_orders), g AS (
    SELECT Customer_ID, CASE lower(trim(Refund_Reason))
        WHEN 'late delivery' THEN 'Late Delivery' WHEN 'wrong item' THEN 'Wrong Item'
        WHEN 'missing item' THEN 'Missing Item' WHEN 'poor quality' THEN 'Poor Quality'
        WHEN 'damaged packaging' THEN 'Damaged Packaging' WHEN 'item not received' THEN 'Item Not Received' END AS Refund_Reason, count(*)::BIGINT AS reason_count
    FROM o WHERE Refund_Requested GROUP BY ALL
), s AS (
    SELECT *, sum(reason_count) OVER (PARTITION BY Customer_ID) AS tot FROM g
)
SELECT Customer_ID, Refund_Reason, reason_count, (CASE WHEN tot > 0 THEN ((20000 * (reason_count)::HUGEINT + tot) // (2 * tot))::DOUBLE / 100 END) AS reason_percentage FROM s
