-- Category-months of the sales span without any sale of that category.
WITH bounds AS (
    SELECT CAST(date_trunc('month', min(order_date)) AS DATE) AS lo,
           CAST(date_trunc('month', max(order_date)) AS DATE) AS hi
    FROM sales_history
), months AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM bounds
), cats AS (
    SELECT DISTINCT category FROM sku_master WHERE category IS NOT NULL
), covered AS (
    SELECT DISTINCT k.category, CAST(date_trunc('month', s.order_date) AS DATE) AS month_start
    FROM sales_history s JOIN sku_master k ON k.sku_id = s.sku_id
    WHERE s.order_date IS NOT NULL AND k.category IS NOT NULL
)
SELECT c.category, m.month_start
FROM cats c CROSS JOIN months m
WHERE NOT EXISTS (SELECT 1 FROM covered v WHERE v.category = c.category AND v.month_start = m.month_start)
ORDER BY 1, 2
