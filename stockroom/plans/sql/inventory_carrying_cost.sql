-- Average stock value per SKU and its annual carrying cost at 25 percent.
WITH stock AS (
    SELECT sku_id, sum(inventory_value) AS v_sum, count(inventory_value) AS v_n FROM inventory_snapshot GROUP BY sku_id
)
SELECT k.sku_id, k.category,
       CAST(CASE WHEN v_n > 0 THEN sign(v_sum) * CAST((2 * abs(CAST(v_sum * 100 AS HUGEINT)) * 10000 + v_n)
                                                      // (2 * CAST(v_n AS HUGEINT)) AS DECIMAL(24,0)) * 0.000001 END
            AS DECIMAL(22,6)) AS avg_inventory_value,
       CAST(CASE WHEN v_n > 0 THEN sign(v_sum) * CAST((2 * abs(CAST(v_sum * 100 AS HUGEINT)) * 25 + 100 * v_n)
                                                      // (2 * 100 * CAST(v_n AS HUGEINT)) AS DECIMAL(24,0)) * 0.01 END
            AS DECIMAL(22,2)) AS annual_carrying_cost
FROM sku_master k LEFT JOIN stock s ON s.sku_id = k.sku_id
