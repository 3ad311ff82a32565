-- Per day, cut activity against the next report's billing gate.
WITH d AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(x)),
c AS (SELECT CAST(ts AS DATE) AS day, COUNT(*) AS n, ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS v FROM cuts GROUP BY 1),
pb AS (SELECT CAST(ts AS DATE) AS day, branch_id, ROUND(COALESCE(SUM(amount), 0), 2) AS v FROM billing WHERE branch_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT day, SUM(v) AS net FROM pb GROUP BY day),
g AS (
    SELECT d.day, COALESCE(c.n, 0) AS cut_lines, CAST(COALESCE(c.v, 0) AS DECIMAL(18, 2)) AS cut_value,
           CAST(COALESCE(n.net, 0) AS DECIMAL(20, 2)) AS net_revenue
    FROM d LEFT JOIN c ON c.day = d.day LEFT JOIN n ON n.day = d.day
)
SELECT *, net_revenue > 0 AS gate_open, day(day + 1) = 1 AS month_close_next,
       NOT (net_revenue > 0) AND NOT (day(day + 1) = 1) AND cut_lines > 0 AS hidden
FROM g
