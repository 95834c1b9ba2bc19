WITH o AS (SELECT DISTINCT * FROM food_orders), r AS (SELECT CASE lower(trim(Refund_Reason))
        WHEN 'late delivery' THEN 'Late Delivery' WHEN 'wrong item' THEN 'Wrong Item'
        WHEN 'missing item' THEN 'Missing Item' WHEN 'poor quality' THEN 'Poor Quality'
        WHEN 'damaged packaging' THEN 'Damaged Packaging' WHEN 'item not received' THEN 'Item Not Received' END AS Refund_Reason FROM o)
SELECT Refund_Reason, count(*)::BIGINT AS Count FROM r WHERE Refund_Reason IS NOT NULL GROUP BY ALL ORDER BY Count DESC, Refund_Reason
