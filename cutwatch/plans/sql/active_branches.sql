-- Branches with a cut or billing row in March 2026 and which sources they appear in.
WITH c AS (SELECT DISTINCT branch_id FROM cuts WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-04-01'),
     b AS (SELECT DISTINCT branch_id FROM billing WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-04-01')
SELECT COALESCE(c.branch_id, b.branch_id) AS branch_id, c.branch_id IS NOT NULL AS has_cuts, b.branch_id IS NOT NULL AS has_billing
FROM c FULL JOIN b ON c.branch_id = b.branch_id
WHERE COALESCE(c.branch_id, b.branch_id) IS NOT NULL
