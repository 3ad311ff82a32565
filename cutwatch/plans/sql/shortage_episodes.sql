-- Cut days of a product in a branch, at most seven days apart within an episode.
WITH lines AS (
    SELECT branch_id, product_id, ts::DATE AS day, order_id, qty, qty * unit_price AS value
    FROM cuts WHERE branch_id IS NOT NULL AND qty > 0
),
days AS (
    SELECT *, lag(day) OVER (PARTITION BY branch_id, product_id ORDER BY day) AS before
    FROM (SELECT DISTINCT branch_id, product_id, day FROM lines)
),
numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR day - before > 7) OVER (PARTITION BY branch_id, product_id ORDER BY day) AS episode
    FROM days
)
SELECT
    branch_id, product_id, min(day) AS start_date, max(day) AS end_date, count(DISTINCT day) AS cut_days,
    count(DISTINCT order_id) AS orders, sum(qty)::DECIMAL(24, 3) AS cut_qty,
    round(coalesce(sum(value), 0), 2)::DECIMAL(18, 2) AS cut_value,
    (SELECT max(ts)::DATE FROM cuts) - max(day) <= 7 AS is_open
FROM lines JOIN numbered USING (branch_id, product_id, day)
GROUP BY branch_id, product_id, episode
