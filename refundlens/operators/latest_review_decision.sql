WITH cs AS (SELECT DISTINCT * FROM review_outcomes), l AS (
    SELECT Customer_ID, count(*)::BIGINT AS cases, (count(*) FILTER (WHERE decided_at IS NULL))::BIGINT AS open_cases,
        arg_max(decision, (epoch_us(decided_at), case_id)) FILTER (WHERE decided_at IS NOT NULL) AS latest_decision,
        max(decided_at) AS latest_decided_at
    FROM cs GROUP BY 1
)
SELECT * FROM l
