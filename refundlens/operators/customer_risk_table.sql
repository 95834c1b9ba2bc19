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
), flagged AS (
    SELECT * FROM stats WHERE Total_Orders >= 5 AND Refund_Rate > 30
), rr AS (
    SELECT Customer_ID, reason, count(*) AS cnt FROM c WHERE req GROUP BY ALL
), rep AS (
    SELECT Customer_ID, max(cnt) FILTER (WHERE reason IS NOT NULL) AS top,
        sum(cnt * length(reason)) FILTER (WHERE reason IS NOT NULL) AS chars,
        sum(cnt) FILTER (WHERE reason IS NOT NULL) AS reasoned
    FROM rr GROUP BY ALL
), tl AS (
    SELECT Customer_ID, min(d) AS f, max(d) AS l, count(*) AS k FROM c WHERE req GROUP BY ALL
), s AS (
    SELECT fl.*, coalesce(round_even((coalesce(rep.top, 0)::DOUBLE / fl.Total_Refunds * 100) * 100, 0) / 100, 0) AS Reason_Repetition_Rate,
        coalesce(rep.chars::DOUBLE / rep.reasoned, 0) AS Avg_Reason_Length,
        (tl.l - tl.f)::BIGINT AS Days_Span,
        coalesce(round_even(fl.Total_Refunds::DOUBLE / ((tl.l - tl.f) + 1) * 10000, 0) / 10000, 0) AS Refunds_Per_Day
    FROM flagged fl LEFT JOIN rep USING (Customer_ID) LEFT JOIN tl USING (Customer_ID)
), b AS (
    SELECT min(Refund_Rate) AS mn0, max(Refund_Rate) AS mx0, min(Reason_Repetition_Rate) AS mn1, max(Reason_Repetition_Rate) AS mx1, min(Refunds_Per_Day) AS mn2, max(Refunds_Per_Day) AS mx2, min(Avg_Reason_Length) AS mn3, max(Avg_Reason_Length) AS mx3 FROM s
), scored AS (
    SELECT s.Customer_ID, s.Total_Orders, s.Total_Refunds, s.Total_Refund_Amount, s.Refund_Rate,
        s.Reason_Repetition_Rate, s.Avg_Reason_Length, s.Days_Span, s.Refunds_Per_Day,
        round_even(((s.Refund_Rate * (100.0 / CASE WHEN (b.mx0 - b.mn0) = 0 THEN 1.0 ELSE (b.mx0 - b.mn0) END) + (0.0 - b.mn0 * (100.0 / CASE WHEN (b.mx0 - b.mn0) = 0 THEN 1.0 ELSE (b.mx0 - b.mn0) END))) * 0.4 + (s.Reason_Repetition_Rate * (100.0 / CASE WHEN (b.mx1 - b.mn1) = 0 THEN 1.0 ELSE (b.mx1 - b.mn1) END) + (0.0 - b.mn1 * (100.0 / CASE WHEN (b.mx1 - b.mn1) = 0 THEN 1.0 ELSE (b.mx1 - b.mn1) END))) * 0.3 + (s.Refunds_Per_Day * (100.0 / CASE WHEN (b.mx2 - b.mn2) = 0 THEN 1.0 ELSE (b.mx2 - b.mn2) END) + (0.0 - b.mn2 * (100.0 / CASE WHEN (b.mx2 - b.mn2) = 0 THEN 1.0 ELSE (b.mx2 - b.mn2) END))) * 0.2 + (s.Avg_Reason_Length * (100.0 / CASE WHEN (b.mx3 - b.mn3) = 0 THEN 1.0 ELSE (b.mx3 - b.mn3) END) + (0.0 - b.mn3 * (100.0 / CASE WHEN (b.mx3 - b.mn3) = 0 THEN 1.0 ELSE (b.mx3 - b.mn3) END))) * 0.1) * 100, 0) / 100 AS Fraud_Risk_Score, s.Last_Order_Date
    FROM s, b
), cities AS (
    SELECT Customer_ID, trim(City) AS City,
        row_number() OVER (PARTITION BY Customer_ID ORDER BY d DESC NULLS LAST, trim(ID) DESC) AS rn
    FROM c WHERE trim(City) <> ''
), risk AS (
    SELECT scored.Customer_ID, Total_Orders, Total_Refunds, Total_Refund_Amount, Refund_Rate, Reason_Repetition_Rate,
        Avg_Reason_Length, Days_Span, Refunds_Per_Day, Fraud_Risk_Score,
        CASE WHEN Fraud_Risk_Score > -1 AND Fraud_Risk_Score <= 40 THEN 'Low'
             WHEN Fraud_Risk_Score > 40 AND Fraud_Risk_Score <= 70 THEN 'Medium'
             WHEN Fraud_Risk_Score > 70 AND Fraud_Risk_Score <= 100 THEN 'High' END AS Risk_Tier,
        Last_Order_Date, cities.City
    FROM scored LEFT JOIN cities ON cities.Customer_ID = scored.Customer_ID AND cities.rn = 1
)
SELECT * FROM risk ORDER BY Fraud_Risk_Score DESC, Customer_ID
