WITH o AS (
    SELECT DISTINCT ID, Customer_ID, Order_Date, Refund_Requested FROM food_orders
), m AS (
    SELECT Customer_ID,
        date_trunc('month', coalesce(try_strptime(trim(Order_Date), '%d-%m-%Y'), try_strptime(trim(Order_Date), '%d/%m/%Y'))::DATE)::DATE AS month,
        coalesce(Refund_Requested, false) AS refund
    FROM o
), valid AS (
    SELECT * FROM m WHERE Customer_ID IS NOT NULL AND month IS NOT NULL
), cohorts AS (
    SELECT Customer_ID, min(month) AS cohort_month FROM valid WHERE refund GROUP BY Customer_ID
), calendar AS (
    SELECT unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month
), months AS (
    SELECT c.Customer_ID, c.cohort_month, g.month FROM cohorts c JOIN calendar g ON g.month >= c.cohort_month
), status AS (
    SELECT x.Customer_ID, x.cohort_month, x.month, count(*) AS n, count(*) FILTER (WHERE v.refund) AS k
    FROM months x JOIN valid v ON v.Customer_ID = x.Customer_ID AND v.month <= x.month
    GROUP BY ALL
), cal AS (
    SELECT c.cohort_month, count(*)::BIGINT AS cohort_customers, g.month
    FROM cohorts c JOIN calendar g ON g.month >= c.cohort_month
    GROUP BY c.cohort_month, g.month
)
SELECT cal.cohort_month, cal.month,
    (date_diff('month', cal.cohort_month, cal.month))::INTEGER AS months_since_cohort,
    cal.cohort_customers,
    (count(s.Customer_ID) FILTER (WHERE s.n >= 5 AND round_even(s.k::DOUBLE / s.n * 100 * 100, 0) / 100 > 30))::BIGINT AS flagged_customers,
    (count(s.Customer_ID) FILTER (WHERE s.n >= 5 AND round_even(s.k::DOUBLE / s.n * 100 * 100, 0) / 100 > 30))::DOUBLE / cal.cohort_customers * 100 AS flagged_share
FROM cal LEFT JOIN status s ON s.cohort_month = cal.cohort_month AND s.month = cal.month
GROUP BY cal.cohort_month, cal.month, cal.cohort_customers
