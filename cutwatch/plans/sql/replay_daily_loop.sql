-- The decision each acting daily poll made, from billing loaded by the poll's moment.
WITH polls AS (
    SELECT CAST(requested_at AS DATE) AS report_date, request_id, requested_at FROM report_requests
    WHERE mode = 'daily' AND requested_at >= CAST(CAST(requested_at AS DATE) AS TIMESTAMP) + INTERVAL 8 HOUR
), first_poll AS (
    SELECT report_date, arg_min(request_id, requested_at) AS request_id, MIN(requested_at) AS decided_at FROM polls GROUP BY 1
), acting AS (
    SELECT * FROM first_poll f
    WHERE f.report_date NOT IN (SELECT report_date FROM run_ledger)
      AND NOT (day(f.report_date) = 1 AND strftime(f.report_date - 1, '%Y-%m') IN (SELECT closing_key FROM run_ledger WHERE closing_key IS NOT NULL))
), pb AS (
    SELECT a.report_date, b.branch_id, ROUND(COALESCE(SUM(b.amount), 0), 2) AS v
    FROM acting a JOIN billing b ON CAST(b.ts AS DATE) = a.report_date - 1 AND b.loaded_at <= a.decided_at AND b.branch_id IS NOT NULL
    GROUP BY 1, 2
), n AS (SELECT report_date, SUM(v) AS net FROM pb GROUP BY 1)
SELECT a.report_date, a.request_id, a.decided_at,
       CASE WHEN day(a.report_date) = 1 THEN 'CLOSING' WHEN COALESCE(n.net, 0) > 0 THEN 'DAILY' ELSE 'SKIP' END AS decision,
       CASE WHEN day(a.report_date) = 1 THEN NULL ELSE CAST(COALESCE(n.net, 0) AS DECIMAL(18, 2)) END AS net_revenue
FROM acting a LEFT JOIN n ON n.report_date = a.report_date
