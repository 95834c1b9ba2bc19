SELECT count(*)::BIGINT AS rows, count(DISTINCT ID)::BIGINT AS distinct_orders,
    (count(*) - count(DISTINCT ID))::BIGINT AS repeated_rows, 15::BIGINT AS columns FROM food_orders
