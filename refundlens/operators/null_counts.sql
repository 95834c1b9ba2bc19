SELECT 'ID' AS column, 'string' AS data_type, (count(*) FILTER (WHERE "ID" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Order_Date' AS column, 'string' AS data_type, (count(*) FILTER (WHERE "Order_Date" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Customer_ID' AS column, 'string' AS data_type, (count(*) FILTER (WHERE "Customer_ID" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'City' AS column, 'string' AS data_type, (count(*) FILTER (WHERE "City" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Delivery_person_Age' AS column, 'double' AS data_type, (count(*) FILTER (WHERE "Delivery_person_Age" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'multiple_deliveries' AS column, 'double' AS data_type, (count(*) FILTER (WHERE "multiple_deliveries" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Restaurant_ID' AS column, 'string' AS data_type, (count(*) FILTER (WHERE "Restaurant_ID" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Order_Value' AS column, 'double' AS data_type, (count(*) FILTER (WHERE "Order_Value" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Time_taken_min' AS column, 'bigint' AS data_type, (count(*) FILTER (WHERE "Time_taken_min" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Customer_Rating' AS column, 'double' AS data_type, (count(*) FILTER (WHERE "Customer_Rating" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Refund_Requested' AS column, 'boolean' AS data_type, (count(*) FILTER (WHERE "Refund_Requested" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Refund_Reason' AS column, 'string' AS data_type, (count(*) FILTER (WHERE "Refund_Reason" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Refund_Amount' AS column, 'double' AS data_type, (count(*) FILTER (WHERE "Refund_Amount" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Complaint_Text' AS column, 'string' AS data_type, (count(*) FILTER (WHERE "Complaint_Text" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
UNION ALL SELECT 'Ingested_At' AS column, 'timestamp' AS data_type, (count(*) FILTER (WHERE "Ingested_At" IS NULL))::BIGINT AS nulls, count(*)::BIGINT AS rows FROM food_orders
