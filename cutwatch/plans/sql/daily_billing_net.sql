-- Net billing per day and branch, plus a daily TOTAL row of the rounded branch sums.
WITH pb AS (SELECT CAST(ts AS DATE) AS bill_date, branch_id, CAST(ROUND(COALESCE(SUM(amount), 0), 2) AS DECIMAL(20, 2)) AS revenue,
                   COUNT(*) AS lines
            FROM billing WHERE branch_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM pb
UNION ALL
SELECT bill_date, 'TOTAL', CAST(SUM(revenue) AS DECIMAL(20, 2)), SUM(lines) FROM pb GROUP BY bill_date
