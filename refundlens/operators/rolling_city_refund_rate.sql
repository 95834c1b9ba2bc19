WITH o AS (SELECT DISTINCT * FROM food_orders), d AS (
    SELECT lower(trim(City)) AS City, coalesce(try_strptime(trim(Order_Date), '%d-%m-%Y'), try_strptime(trim(Order_Date), '%d/%m/%Y'))::DATE AS day, count(*) AS n, count(*) FILTER (WHERE Refund_Requested) AS k
    FROM o WHERE lower(trim(City)) <> '' AND coalesce(try_strptime(trim(Order_Date), '%d-%m-%Y'), try_strptime(trim(Order_Date), '%d/%m/%Y'))::DATE IS NOT NULL GROUP BY 1, 2
)
SELECT a.City, a.day, sum(b.n)::BIGINT AS orders_7d, sum(b.k)::BIGINT AS refunds_7d, sum(b.k)::DOUBLE / sum(b.n) * 100 AS refund_rate_7d
FROM d a JOIN d b ON a.City = b.City AND b.day BETWEEN a.day - 6 AND a.day GROUP BY a.City, a.day
