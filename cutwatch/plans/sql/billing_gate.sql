-- Per report date from 2025-01-02 to 2026-07-01: the previous day's net billing and whether it is positive.
WITH d AS (SELECT CAST(x AS DATE) AS report_date FROM range(DATE '2025-01-02', DATE '2026-07-02', INTERVAL 1 DAY) t(x)),
     pb AS (SELECT CAST(ts AS DATE) AS day, branch_id, ROUND(COALESCE(SUM(amount), 0), 2) AS v
            FROM billing WHERE branch_id IS NOT NULL GROUP BY 1, 2),
     n AS (SELECT day, SUM(v) AS net FROM pb GROUP BY day)
SELECT d.report_date, CAST(COALESCE(n.net, 0) AS DECIMAL(20, 2)) AS net_revenue, COALESCE(n.net, 0) > 0 AS has_billing
FROM d LEFT JOIN n ON n.day = d.report_date - 1
