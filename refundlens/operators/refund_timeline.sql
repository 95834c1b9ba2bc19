WITH o AS (
    SELECT DISTINCT ID, Customer_ID, Order_Date, City, Refund_Requested, Refund_Amount, Refund_Reason FROM food_orders
), c AS (
    SELECT ID, Customer_ID, City, coalesce(try_strptime(trim(Order_Date), '%d-%m-%Y'), try_strptime(trim(Order_Date), '%d/%m/%Y'))::DATE AS d,
        coalesce(Refund_Requested, false) AS req, Refund_Amount AS amt,
        CASE lower(trim(Refund_Reason))
        WHEN 'late delivery' THEN 'Late Delivery' WHEN 'wrong item' THEN 'Wrong Item'
        WHEN 'missing item' THEN 'Missing Item' WHEN 'poor quality' THEN 'Poor Quality'
        WHEN 'damaged packaging' THEN 'Damaged Packaging' WHEN 'item not received' THEN 'Item Not Received' END AS reason
    FROM o
)
SELECT Customer_ID, min(d) AS First_Refund, max(d) AS Last_Refund, count(*)::BIGINT AS Refund_Count,
    (max(d) - min(d))::BIGINT AS Days_Span,
    round_even(count(*)::DOUBLE / ((max(d) - min(d)) + 1) * 10000, 0) / 10000 AS Refunds_Per_Day
FROM c WHERE req GROUP BY Customer_ID
