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
), stats AS (
    SELECT Customer_ID, count(*)::BIGINT AS Total_Orders, (count(*) FILTER (WHERE req))::BIGINT AS Total_Refunds,
        sum(amt::DECIMAL(18,2))::DECIMAL(18,2) AS Total_Refund_Amount,
        round_even(((count(*) FILTER (WHERE req))::DOUBLE / count(*) * 100) * 100, 0) / 100 AS Refund_Rate,
        max(d) AS Last_Order_Date
    FROM c GROUP BY Customer_ID
)
SELECT Customer_ID, Total_Orders, Total_Refunds, Total_Refund_Amount, Refund_Rate FROM stats WHERE Total_Orders >= 5
