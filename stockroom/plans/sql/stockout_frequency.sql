-- Weeks counted, weeks with a zero count and their percentage per SKU.
WITH weeks AS (
    SELECT sku_id, week_ending, max(CASE WHEN units_on_hand = 0 THEN 1 ELSE 0 END) AS out_flag
    FROM inventory_snapshot WHERE units_on_hand IS NOT NULL AND week_ending IS NOT NULL
    GROUP BY sku_id, week_ending
), per_sku AS (
    SELECT sku_id, count(*) AS weeks_counted, sum(out_flag) AS stockout_weeks FROM weeks GROUP BY sku_id
)
SELECT p.sku_id, k.category, CAST(p.weeks_counted AS BIGINT) AS weeks_counted,
       CAST(p.stockout_weeks AS BIGINT) AS stockout_weeks,
       CAST(CAST((2 * CAST(p.stockout_weeks AS HUGEINT) * 10000 + p.weeks_counted) // (2 * CAST(p.weeks_counted AS HUGEINT))
                 AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS stockout_pct
FROM per_sku p JOIN sku_master k ON k.sku_id = p.sku_id
