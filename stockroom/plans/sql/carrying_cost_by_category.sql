-- Average stock value and annual carrying cost at 25 percent, rolled up per product category.
WITH stock AS (
    SELECT sku_id, sum(inventory_value) AS v_sum, count(inventory_value) AS v_n FROM inventory_snapshot GROUP BY sku_id
), per_sku AS (
    SELECT k.sku_id, k.category,
           CAST(CASE WHEN v_n > 0 THEN sign(v_sum) * CAST((2 * abs(CAST(v_sum * 100 AS HUGEINT)) * 10000 + v_n)
                                                          // (2 * CAST(v_n AS HUGEINT)) AS DECIMAL(24,0)) * 0.000001 END
                AS DECIMAL(22,6)) AS avg_value
    FROM sku_master k LEFT JOIN stock s ON s.sku_id = k.sku_id
), per_cat AS (
    SELECT category, count(*) AS skus, count(avg_value) AS stocked, CAST(sum(avg_value) AS DECIMAL(28,6)) AS total
    FROM per_sku GROUP BY category
)
SELECT category, CAST(skus AS BIGINT) AS skus, CAST(stocked AS BIGINT) AS stocked_skus, total AS avg_inventory_value,
       CAST(CASE WHEN total IS NOT NULL THEN sign(total) * CAST((2 * abs(CAST(total * 1000000 AS HUGEINT)) * 25 + 1000000)
                                                                // 2000000 AS DECIMAL(24,0)) * 0.01 END AS DECIMAL(24,2))
           AS annual_carrying_cost
FROM per_cat
ORDER BY category NULLS FIRST
