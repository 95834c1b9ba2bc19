WITH e AS (SELECT DISTINCT * FROM refund_requests), ids AS (SELECT DISTINCT trim(ID) AS id FROM food_orders),
matched AS (SELECT DISTINCT request_id FROM e WHERE order_id IN (SELECT id FROM ids))
SELECT request_id, arg_min(order_id, (epoch_us(event_time), event_id)) AS order_id, arg_min(Customer_ID, (epoch_us(event_time), event_id)) AS Customer_ID,
    min(event_time) AS first_event_time
FROM e WHERE request_id NOT IN (SELECT request_id FROM matched) GROUP BY 1
