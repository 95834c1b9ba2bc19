WITH o AS (SELECT DISTINCT * FROM food_orders)
SELECT 'Delivery_person_Age' AS column, trunc(median(Delivery_person_Age))::BIGINT AS fill_value,
    (count(*) FILTER (WHERE Delivery_person_Age IS NULL))::BIGINT AS filled_rows FROM o
UNION ALL SELECT 'multiple_deliveries', 0::BIGINT, (count(*) FILTER (WHERE multiple_deliveries IS NULL))::BIGINT FROM o
