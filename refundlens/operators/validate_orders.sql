WITH o AS (SELECT DISTINCT ID, Order_Date, Refund_Requested, Refund_Reason, Refund_Amount, Delivery_person_Age, Customer_Rating FROM food_orders),
v AS (
    SELECT ID, coalesce(try_strptime(trim(Order_Date), '%d-%m-%Y'), try_strptime(trim(Order_Date), '%d/%m/%Y'))::DATE IS NULL AS r_date,
        (CASE lower(trim(Refund_Reason))
        WHEN 'late delivery' THEN 'Late Delivery' WHEN 'wrong item' THEN 'Wrong Item'
        WHEN 'missing item' THEN 'Missing Item' WHEN 'poor quality' THEN 'Poor Quality'
        WHEN 'damaged packaging' THEN 'Damaged Packaging' WHEN 'item not received' THEN 'Item Not Received' END) IS NOT NULL AND NOT coalesce(Refund_Requested, false) AS r_rwr,
        coalesce(Refund_Requested, false) AND (CASE lower(trim(Refund_Reason))
        WHEN 'late delivery' THEN 'Late Delivery' WHEN 'wrong item' THEN 'Wrong Item'
        WHEN 'missing item' THEN 'Missing Item' WHEN 'poor quality' THEN 'Poor Quality'
        WHEN 'damaged packaging' THEN 'Damaged Packaging' WHEN 'item not received' THEN 'Item Not Received' END) IS NULL AS r_rwo,
        coalesce(Refund_Amount < 0 OR (NOT coalesce(Refund_Requested, false) AND Refund_Amount <> 0)
            OR (coalesce(Refund_Requested, false) AND Refund_Amount = 0), false) AS r_amount,
        coalesce(Delivery_person_Age < 15 OR Delivery_person_Age > 70, false) AS r_age,
        coalesce(Customer_Rating < 1 OR Customer_Rating > 5, false) AS r_rating
    FROM o
)
SELECT ID, 'date' AS rule FROM v WHERE r_date
UNION ALL SELECT ID, 'reason_without_refund' FROM v WHERE r_rwr
UNION ALL SELECT ID, 'refund_without_reason' FROM v WHERE r_rwo
UNION ALL SELECT ID, 'amount' FROM v WHERE r_amount
UNION ALL SELECT ID, 'age' FROM v WHERE r_age
UNION ALL SELECT ID, 'rating' FROM v WHERE r_rating
