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
), e AS (SELECT DISTINCT * FROM refund_requests), rq AS (
    SELECT request_id, arg_min(Customer_ID, (epoch_us(event_time), event_id)) AS Customer_ID,
        arg_max(status, (epoch_us(event_time), event_id)) FILTER (WHERE status IN ('approved', 'rejected')) AS final,
        sum(amount::DECIMAL(18,2)) FILTER (WHERE status = 'paid') AS paid
    FROM e GROUP BY 1
), rc AS (
    SELECT Customer_ID, count(*) AS requests, count(*) FILTER (WHERE final = 'rejected') AS rejected_requests, sum(paid) AS paid_amount
    FROM rq GROUP BY 1
)
SELECT s.Customer_ID, s.Total_Orders AS orders, s.Total_Refunds AS refunds, s.Refund_Rate AS refund_rate,
    coalesce(rc.requests, 0)::BIGINT AS requests, coalesce(rc.rejected_requests, 0)::BIGINT AS rejected_requests,
    coalesce(rc.paid_amount, 0)::DOUBLE AS paid_amount, l.latest_decision
FROM stats s LEFT JOIN rc USING (Customer_ID) LEFT JOIN l USING (Customer_ID)
