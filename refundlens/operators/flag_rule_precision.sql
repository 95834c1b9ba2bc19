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
), cs AS (SELECT DISTINCT * FROM review_outcomes), l AS (
    SELECT Customer_ID, count(*)::BIGINT AS cases, (count(*) FILTER (WHERE decided_at IS NULL))::BIGINT AS open_cases,
        arg_max(decision, (epoch_us(decided_at), case_id)) FILTER (WHERE decided_at IS NOT NULL) AS latest_decision,
        max(decided_at) AS latest_decided_at
    FROM cs GROUP BY 1
), lab AS (
    SELECT Customer_ID, CASE latest_decision WHEN 'confirmed_abuse' THEN 1 WHEN 'cleared' THEN 0 END AS label FROM l
), j AS (
    SELECT coalesce(s.Total_Orders >= 5 AND s.Refund_Rate > 30, false) AS flagged, label
    FROM lab LEFT JOIN stats s USING (Customer_ID) WHERE label IS NOT NULL
)
SELECT flagged, count(*)::BIGINT AS customers, (count(*) FILTER (WHERE label = 1))::BIGINT AS confirmed,
    (count(*) FILTER (WHERE label = 0))::BIGINT AS cleared,
    (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) * 100 AS confirmed_share
FROM j GROUP BY 1
