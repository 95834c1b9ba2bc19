WITH cs AS (SELECT DISTINCT * FROM review_outcomes)
SELECT reviewer, (count(*) FILTER (WHERE decided_at IS NOT NULL))::BIGINT AS decided,
    (count(*) FILTER (WHERE decided_at IS NULL))::BIGINT AS open,
    CASE WHEN count(*) FILTER (WHERE decided_at IS NOT NULL) > 0 THEN
        (count(*) FILTER (WHERE decided_at IS NOT NULL AND decision = 'confirmed_abuse'))::DOUBLE
        / (count(*) FILTER (WHERE decided_at IS NOT NULL)) * 100 END AS confirmed_share,
    quantile_cont((epoch_us(decided_at) - epoch_us(opened_at))::DOUBLE / 3600e6, 0.5) FILTER (WHERE decided_at IS NOT NULL) AS median_hours
FROM cs GROUP BY 1
