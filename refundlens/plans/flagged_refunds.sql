WITH o AS (SELECT DISTINCT * FROM food_orders), per AS (
    SELECT Customer_ID, count(*)::BIGINT AS total_orders, (count(*) FILTER (WHERE Refund_Requested))::BIGINT AS total_refunds,
        sum(Refund_Amount::DECIMAL(18,2))::DECIMAL(18,2) AS total_refund_amount
    FROM o GROUP BY Customer_ID
), flagged AS (SELECT * FROM per WHERE total_orders >= 5 AND total_refunds * 100 > 30 * total_orders)
SELECT ID, Customer_ID, Order_Date, City, Refund_Reason, Refund_Amount, Complaint_Text
FROM o WHERE Refund_Requested AND Customer_ID IN (SELECT Customer_ID FROM flagged)
