WITH e AS (SELECT DISTINCT * FROM refund_requests)
SELECT event_id, request_id, status, event_time, received_at,
    ((epoch_us(received_at) - epoch_us(event_time)) // 1000000)::BIGINT AS lateness_seconds
FROM e WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000
