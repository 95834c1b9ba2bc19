WITH e AS (SELECT DISTINCT * FROM refund_requests), r AS (
    SELECT request_id, min(event_time) FILTER (WHERE status = 'submitted') AS submitted_at,
        min(event_time) FILTER (WHERE status IN ('approved', 'rejected')) AS decided_at,
        arg_min(channel, (epoch_us(event_time), event_id)) FILTER (WHERE status = 'submitted') AS channel
    FROM e GROUP BY 1
), s AS (SELECT * FROM r WHERE submitted_at IS NOT NULL),
days AS (SELECT unnest(generate_series(min(submitted_at)::DATE, max(submitted_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM s)
SELECT day, (SELECT count(*) FROM s WHERE s.submitted_at < day + INTERVAL 1 DAY
    AND (s.decided_at IS NULL OR s.decided_at >= day + INTERVAL 1 DAY))::BIGINT AS open_requests FROM days
