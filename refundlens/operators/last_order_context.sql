WITH c AS (
    SELECT Customer_ID, ID, City, coalesce(try_strptime(trim(Order_Date), '%d-%m-%Y'), try_strptime(trim(Order_Date), '%d/%m/%Y'))::DATE AS d FROM food_orders
), cities AS (
    SELECT Customer_ID, trim(City) AS City,
        row_number() OVER (PARTITION BY Customer_ID ORDER BY d DESC NULLS LAST, trim(ID) DESC) AS rn
    FROM c WHERE trim(City) <> ''
)
SELECT a.Customer_ID, a.Last_Order_Date, cities.City
FROM (SELECT Customer_ID, max(d) AS Last_Order_Date FROM c GROUP BY ALL) a
LEFT JOIN cities ON cities.Customer_ID = a.Customer_ID AND cities.rn = 1
