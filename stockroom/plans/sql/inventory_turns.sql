-- Annualised cost of goods sold, average stock value, turns and days on hand per SKU.
WITH span AS (
    SELECT CAST(datediff('day', min(order_date), max(order_date)) + 1 AS HUGEINT) AS days FROM sales_history
), units AS (
    SELECT sku_id, sum(coalesce(units_shipped, 0)) AS units FROM sales_history GROUP BY sku_id
), stock AS (
    SELECT sku_id, sum(inventory_value) AS v_sum, count(inventory_value) AS v_n,
           sum(days_on_hand) AS d_sum, count(days_on_hand) AS d_n
    FROM inventory_snapshot GROUP BY sku_id
), base AS (
    SELECT k.sku_id, k.category,
           CAST(coalesce(u.units * k.unit_cost, 0) * 100 AS HUGEINT) AS cogs_c,
           s.v_sum, s.v_n, s.d_sum, s.d_n
    FROM sku_master k LEFT JOIN units u ON u.sku_id = k.sku_id LEFT JOIN stock s ON s.sku_id = k.sku_id
), annual AS (
    SELECT b.*,
           CASE WHEN cogs_c = 0 THEN CAST(0 AS HUGEINT)
                ELSE (2 * cogs_c * 365 + span.days) // (2 * span.days) END AS annual_c
    FROM base b CROSS JOIN span
)
SELECT sku_id, category,
       CAST(CAST(annual_c AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS annual_cogs,
       CAST(CASE WHEN v_n > 0 THEN sign(v_sum) * CAST((2 * abs(CAST(v_sum * 100 AS HUGEINT)) * 10000 + v_n) // (2 * CAST(v_n AS HUGEINT))
                                                      AS DECIMAL(24,0)) * 0.000001 END AS DECIMAL(22,6)) AS avg_inventory_value,
       CAST(CASE WHEN v_n > 0 AND v_sum <> 0 THEN
            sign(v_sum) * CAST((2 * annual_c * v_n * 100 + abs(CAST(v_sum * 100 AS HUGEINT)))
                               // (2 * abs(CAST(v_sum * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01
       END AS DECIMAL(10,2)) AS inventory_turns,
       CAST(CASE WHEN v_n > 0 AND annual_c > 0 THEN
            sign(v_sum) * CAST((2 * abs(CAST(v_sum * 100 AS HUGEINT)) * 365 * 10 + v_n * annual_c) // (2 * v_n * annual_c) AS DECIMAL(20,0)) * 0.1
       END AS DECIMAL(10,1)) AS days_on_hand_calc,
       CAST(CASE WHEN d_n > 0 THEN sign(d_sum) * CAST((2 * abs(CAST(d_sum * 100 AS HUGEINT)) * 10 + 100 * d_n) // (2 * 100 * CAST(d_n AS HUGEINT))
                                                      AS DECIMAL(20,0)) * 0.1 END AS DECIMAL(10,1)) AS days_on_hand_reported
FROM annual
ORDER BY inventory_turns DESC NULLS LAST, sku_id
