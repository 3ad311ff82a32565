-- Branches with free stock of the products that other branches had cut on 2026-03-16.
WITH free AS (
    SELECT DISTINCT product_id, branch_id, on_hand - coalesce(blocked, 0) - coalesce(damaged, 0) AS qty FROM stock
),
cut AS (
    SELECT branch_id, product_id, sum(qty) AS cut_qty
    FROM cuts
    WHERE ts >= '2026-03-16' AND ts < '2026-03-17' AND order_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(qty) > 0
)
SELECT
    cut.branch_id, cut.product_id, donor.branch_id AS donor_branch_id, description, cut_qty::DECIMAL(24, 3) AS cut_qty,
    donor.qty::DECIMAL(16, 3) AS donor_free_qty, donor.qty >= cut_qty AS covers_cut
FROM cut
JOIN products USING (product_id)
JOIN free AS own ON own.product_id = cut.product_id AND own.branch_id = cut.branch_id
JOIN free AS donor ON donor.product_id = cut.product_id AND donor.branch_id <> cut.branch_id AND donor.qty > 0
