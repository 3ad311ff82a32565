-- Report dates skipped because the previous day had no positive net billing.
WITH d AS (SELECT CAST(x AS DATE) AS report_date FROM range(DATE '2025-01-02', DATE '2026-07-02', INTERVAL 1 DAY) t(x)),
pb AS (SELECT CAST(ts AS DATE) AS day, branch_id, ROUND(COALESCE(SUM(amount), 0), 2) AS v FROM billing WHERE branch_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT day, SUM(v) AS net FROM pb GROUP BY day),
c AS (SELECT CAST(ts AS DATE) AS day, ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS v FROM cuts GROUP BY 1)
SELECT d.report_date, CAST(COALESCE(n.net, 0) AS DECIMAL(20, 2)) AS net_revenue,
       CASE WHEN n.day IS NULL THEN 'no_rows' WHEN n.net < 0 THEN 'negative' ELSE 'zero' END AS reason,
       dayname(d.report_date - 1) AS weekday, CAST(COALESCE(c.v, 0) AS DECIMAL(18, 2)) AS cut_value_missed
FROM d LEFT JOIN n ON n.day = d.report_date - 1 LEFT JOIN c ON c.day = d.report_date - 1
WHERE day(d.report_date) <> 1 AND NOT (COALESCE(n.net, 0) > 0)
