-- Groups of products whose descriptions match after NFC composition, trimming, single spacing and upper case.
WITH n AS (
    SELECT product_id, description, upper(trim(regexp_replace(nfc_normalize(description), '\s+', ' ', 'g'))) AS norm_description
    FROM products WHERE description IS NOT NULL
)
SELECT norm_description, COUNT(*) AS products, list_sort(list(product_id)) AS product_ids, COUNT(DISTINCT description) AS variants
FROM n GROUP BY norm_description
HAVING COUNT(*) >= 2 OR bool_or(description <> norm_description)
