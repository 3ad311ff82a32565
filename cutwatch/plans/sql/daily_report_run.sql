-- Decisions of a daily run over 2025-01-02 to 2026-06-30 from a fresh ledger.
WITH d AS (SELECT CAST(x AS DATE) AS report_date FROM range(DATE '2025-01-02', DATE '2026-07-01', INTERVAL 1 DAY) t(x)),
     pb AS (SELECT CAST(ts AS DATE) AS day, branch_id, ROUND(COALESCE(SUM(amount), 0), 2) AS v
            FROM billing WHERE branch_id IS NOT NULL GROUP BY 1, 2),
     n AS (SELECT day, SUM(v) AS net FROM pb GROUP BY day),
     todo AS (
        SELECT d.report_date FROM d
        WHERE d.report_date NOT IN (SELECT report_date FROM run_ledger)
          AND NOT (day(d.report_date) = 1 AND strftime(d.report_date - 1, '%Y-%m') IN
                   (SELECT closing_key FROM run_ledger WHERE closing_key IS NOT NULL))
     )
SELECT t.report_date,
       CASE WHEN day(t.report_date) = 1 THEN 'CLOSING' WHEN COALESCE(n.net, 0) > 0 THEN 'DAILY' ELSE 'SKIP' END AS decision,
       CASE WHEN day(t.report_date) = 1 THEN strftime(t.report_date - 1, '%Y-%m') END AS closing_key,
       CAST(COALESCE(n.net, 0) AS DECIMAL(18, 2)) AS net_revenue
FROM todo t LEFT JOIN n ON n.day = t.report_date - 1

