-- Branch KPI and TOTAL of every report sent, from the rows loaded by the moment it was sent.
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
), n AS (SELECT report_date, SUM(v) AS net FROM pb GROUP BY 1), replay AS (
SELECT a.report_date, a.request_id, a.decided_at,
       CASE WHEN day(a.report_date) = 1 THEN 'CLOSING' WHEN COALESCE(n.net, 0) > 0 THEN 'DAILY' ELSE 'SKIP' END AS decision,
       CASE WHEN day(a.report_date) = 1 THEN NULL ELSE CAST(COALESCE(n.net, 0) AS DECIMAL(18, 2)) END AS net_revenue
FROM acting a LEFT JOIN n ON n.report_date = a.report_date
), sent AS (
    SELECT report_date, decided_at AS sent_at, CAST(report_date AS TIMESTAMP) AS x FROM replay WHERE decision <> 'SKIP'
), p AS (
    SELECT report_date, sent_at, 'yesterday' AS period, x - INTERVAL 1 DAY AS s, x AS e FROM sent
    UNION ALL
    SELECT report_date, sent_at, 'month', date_trunc('month', x - INTERVAL 1 DAY), CASE WHEN day(x) = 1 THEN x ELSE x + INTERVAL 1 DAY END FROM sent
), c AS (
    SELECT p.report_date, p.period, x.branch_id, SUM(x.qty * x.unit_price) AS v FROM p JOIN cuts x ON x.ts >= p.s AND x.ts < p.e AND x.loaded_at <= p.sent_at
    GROUP BY ALL
), bl AS (
    SELECT p.report_date, p.period, x.branch_id, SUM(x.amount) AS v FROM p JOIN billing x ON x.ts >= p.s AND x.ts < p.e AND x.loaded_at <= p.sent_at
    GROUP BY ALL
), br AS (
    SELECT report_date, period, branch_id FROM c UNION SELECT report_date, period, branch_id FROM bl
), r AS (
    SELECT br.*, CAST(ROUND(COALESCE(c.v, 0), 2) AS DECIMAL(18, 2)) AS cut_value,
           CAST(ROUND(COALESCE(bl.v, 0), 2) AS DECIMAL(18, 2)) AS revenue
    FROM br LEFT JOIN c USING (report_date, period, branch_id) LEFT JOIN bl USING (report_date, period, branch_id)
    WHERE br.branch_id IS NOT NULL
), k AS (
    SELECT *, CASE WHEN revenue <> 0 THEN CAST(cut_value AS DOUBLE) * 100 / CAST(revenue AS DOUBLE) END AS rate_pct FROM r
)
, t AS (
    SELECT p.report_date, p.period, CAST(SUM(r.cut_value) AS DECIMAL(18, 2)) AS cut_value, CAST(SUM(r.revenue) AS DECIMAL(18, 2)) AS revenue
    FROM p LEFT JOIN r USING (report_date, period) GROUP BY ALL
), tk AS (
    SELECT *, CASE WHEN revenue <> 0 THEN CAST(cut_value AS DOUBLE) * 100 / CAST(revenue AS DOUBLE) END AS rate_pct FROM t
)
SELECT report_date, sent_at, period, branch_id, cut_value, revenue, rate_pct, rate_pct - 0.03 AS deviation_pct,
       CASE WHEN rate_pct > 0.03 THEN 'ABOVE' WHEN rate_pct < 0.03 THEN 'BELOW' ELSE 'ON' END AS status
FROM k JOIN sent USING (report_date)
UNION ALL
SELECT report_date, sent_at, period, 'TOTAL', cut_value, revenue, rate_pct, rate_pct - 0.03,
       CASE WHEN ROUND(rate_pct, 2) > 0.03 THEN 'ABOVE' WHEN ROUND(rate_pct, 2) < 0.03 THEN 'BELOW' ELSE 'ON' END
FROM tk JOIN sent USING (report_date)
