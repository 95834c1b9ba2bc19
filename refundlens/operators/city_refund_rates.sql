WITH o AS (SELECT DISTINCT * FROM food_orders), a AS (
    SELECT lower(trim(City)) AS City, (count(*) FILTER (WHERE Refund_Requested))::BIGINT AS Total_Refunds, count(*)::BIGINT AS Total_Orders
    FROM o WHERE lower(trim(City)) <> '' GROUP BY 1
)
SELECT City, Total_Refunds, round_even((Total_Refunds::DOUBLE / Total_Orders * 100) * 100, 0) / 100 AS Refund_Rate, Total_Orders FROM a
ORDER BY Refund_Rate DESC, City
