SELECT count(DISTINCT Customer_ID)::BIGINT AS customers FROM food_orders
