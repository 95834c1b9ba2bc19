WITH e AS (SELECT DISTINCT * FROM refund_requests), r AS (
    SELECT request_id, arg_min(order_id, (epoch_us(event_time), event_id)) AS order_id, arg_max(status, (epoch_us(event_time), event_id)) AS latest_status,
        count(*) FILTER (WHERE status = 'approved') AS approvals, count(*) FILTER (WHERE status = 'paid') AS payments,
        sum(amount::DECIMAL(18,2)) FILTER (WHERE status = 'paid') AS paid
    FROM e GROUP BY 1
), ords AS (SELECT DISTINCT trim(ID) AS order_id, Refund_Amount FROM food_orders)
SELECT r.request_id, r.order_id, ords.Refund_Amount AS order_refund_amount, r.paid::DOUBLE AS paid_amount,
    CASE WHEN ords.order_id IS NULL THEN 'no_order' WHEN latest_status = 'rejected' THEN 'rejected'
         WHEN approvals = 0 THEN 'pending' WHEN payments = 0 THEN 'unpaid'
         WHEN (paid * 100)::BIGINT = (Refund_Amount::DECIMAL(18,2) * 100)::BIGINT THEN 'full'
         WHEN (paid * 100)::BIGINT < (Refund_Amount::DECIMAL(18,2) * 100)::BIGINT THEN 'partial'
         WHEN (paid * 100)::BIGINT > (Refund_Amount::DECIMAL(18,2) * 100)::BIGINT THEN 'over' END AS outcome
FROM r LEFT JOIN ords ON ords.order_id = r.order_id
