WITH e AS (SELECT DISTINCT * FROM refund_requests), r AS (
    SELECT request_id, min(event_time) FILTER (WHERE status = 'submitted') AS submitted_at,
        min(event_time) FILTER (WHERE status IN ('approved', 'rejected')) AS decided_at,
        arg_min(channel, (epoch_us(event_time), event_id)) FILTER (WHERE status = 'submitted') AS channel
    FROM e GROUP BY 1
), h AS (
    SELECT channel, (epoch_us(decided_at) - epoch_us(submitted_at))::DOUBLE / 3600e6 AS hrs FROM r
    WHERE submitted_at IS NOT NULL AND decided_at IS NOT NULL AND decided_at >= submitted_at
)
SELECT channel, count(*)::BIGINT AS decided_requests, avg(hrs) AS mean_hours,
    quantile_cont(hrs, 0.5) AS p50_hours, quantile_cont(hrs, 0.9) AS p90_hours FROM h GROUP BY 1
