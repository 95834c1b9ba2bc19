WITH e AS (SELECT DISTINCT * FROM refund_requests), r AS (
    SELECT request_id,
        coalesce(arg_min(channel, (epoch_us(event_time), event_id)) FILTER (WHERE status = 'submitted'), arg_min(channel, (epoch_us(event_time), event_id))) AS channel,
        arg_max(status, (epoch_us(event_time), event_id)) FILTER (WHERE status IN ('approved', 'rejected')) AS final,
        arg_max(amount::DECIMAL(18,2), (epoch_us(event_time), event_id)) FILTER (WHERE status = 'approved') AS approved_amount
    FROM e GROUP BY 1
)
SELECT channel, count(*)::BIGINT AS requests, (count(*) FILTER (WHERE final = 'approved'))::BIGINT AS approved,
    (count(*) FILTER (WHERE final = 'rejected'))::BIGINT AS rejected,
    CASE WHEN count(*) FILTER (WHERE final IN ('approved', 'rejected')) > 0 THEN
        (count(*) FILTER (WHERE final = 'approved')) * 100.0 / (count(*) FILTER (WHERE final IN ('approved', 'rejected'))) END::DOUBLE AS approval_rate,
    coalesce(sum(approved_amount) FILTER (WHERE final = 'approved'), 0)::DOUBLE AS granted_amount
FROM r GROUP BY 1
