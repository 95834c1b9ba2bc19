WITH o AS (
    SELECT DISTINCT ID, Order_Date, Refund_Requested, Refund_Amount, Refund_Reason FROM food_orders
), r AS (
    SELECT date_trunc('week', coalesce(try_strptime(trim(Order_Date), '%d-%m-%Y'), try_strptime(trim(Order_Date), '%d/%m/%Y'))::DATE)::DATE AS week_start,
        CASE lower(trim(Refund_Reason))
        WHEN 'late delivery' THEN 'Late Delivery' WHEN 'wrong item' THEN 'Wrong Item'
        WHEN 'missing item' THEN 'Missing Item' WHEN 'poor quality' THEN 'Poor Quality'
        WHEN 'damaged packaging' THEN 'Damaged Packaging' WHEN 'item not received' THEN 'Item Not Received' END AS Refund_Reason,
        Refund_Amount
    FROM o WHERE Refund_Requested
), per AS (
    SELECT week_start, Refund_Reason, count(*)::BIGINT AS refunds, sum(Refund_Amount::DECIMAL(18,2))::DECIMAL(18,2) AS refund_amount
    FROM r WHERE week_start IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT week_start, sum(refunds) AS week_refunds FROM per GROUP BY week_start
)
SELECT c.week_start, c.Refund_Reason, c.refunds, c.refund_amount,
    c.refunds::DOUBLE / w.week_refunds * 100 AS share_of_week,
    CASE WHEN pw.week_start IS NOT NULL THEN coalesce(p.refunds, 0) END::BIGINT AS previous_week_refunds,
    (c.refunds - CASE WHEN pw.week_start IS NOT NULL THEN coalesce(p.refunds, 0) END)::BIGINT AS refunds_change
FROM per c
JOIN weeks w ON w.week_start = c.week_start
LEFT JOIN per p ON p.week_start = c.week_start - INTERVAL 7 DAY AND p.Refund_Reason IS NOT DISTINCT FROM c.Refund_Reason
LEFT JOIN weeks pw ON pw.week_start = c.week_start - INTERVAL 7 DAY
