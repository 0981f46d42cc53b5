-- One row per SKU with revenue, ABC class, fill rate, return value and rate, and inventory turns.
WITH rev AS (
    SELECT sku_id, sum(coalesce(revenue, 0)) AS revenue, sum(coalesce(units_ordered, 0)) AS ordered,
           sum(coalesce(units_shipped, 0)) AS shipped, count(*) AS n
    FROM sales_history GROUP BY sku_id
), every_sku AS (
    SELECT k.sku_id, k.category, k.unit_cost, CAST(coalesce(r.revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
           r.ordered, r.shipped, r.n
    FROM sku_master k LEFT JOIN rev r ON r.sku_id = k.sku_id
), ranked AS (
    SELECT *,
           sum(total_revenue) OVER (PARTITION BY category ORDER BY total_revenue DESC, sku_id ASC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(total_revenue) OVER (PARTITION BY category) AS cat_total
    FROM every_sku
), rets AS (
    SELECT sku_id, sum(coalesce(return_value, 0)) AS return_value FROM return_lines GROUP BY sku_id
), span AS (
    SELECT CAST(datediff('day', min(order_date), max(order_date)) + 1 AS HUGEINT) AS days FROM sales_history
), stock AS (
    SELECT sku_id, sum(inventory_value) AS v_sum, count(inventory_value) AS v_n FROM inventory_snapshot GROUP BY sku_id
), annual AS (
    SELECT r.sku_id,
           CASE WHEN CAST(coalesce(r.shipped * r.unit_cost, 0) * 100 AS HUGEINT) = 0 THEN CAST(0 AS HUGEINT)
                ELSE (2 * CAST(r.shipped * r.unit_cost * 100 AS HUGEINT) * 365 + span.days) // (2 * span.days) END AS annual_c
    FROM every_sku r CROSS JOIN span
)
SELECT r.sku_id, r.category, r.total_revenue,
       CASE WHEN cat_total > 0 AND running * 100 <= cat_total * 80 THEN 'A'
            WHEN cat_total > 0 AND running * 100 <= cat_total * 95 THEN 'B'
            ELSE 'C' END AS abc_class,
       CAST(CASE WHEN r.n IS NOT NULL AND r.ordered > 0 THEN
            CAST((2 * CAST(r.shipped AS HUGEINT) * 10000 + r.ordered) // (2 * CAST(r.ordered AS HUGEINT)) AS DECIMAL(20,0)) * 0.01
       END AS DECIMAL(5,2)) AS fill_rate_pct,
       CAST(coalesce(t.return_value, 0) AS DECIMAL(22,2)) AS return_value,
       CAST(CASE WHEN r.total_revenue <> 0 THEN sign(coalesce(t.return_value, 0)) * sign(r.total_revenue)
                 * CAST((2 * abs(CAST(coalesce(t.return_value, 0) * 100 AS HUGEINT)) * 10000 + abs(CAST(r.total_revenue * 100 AS HUGEINT)))
                        // (2 * abs(CAST(r.total_revenue * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(7,2)) AS return_rate_value_pct,
       CAST(CASE WHEN s.v_n > 0 AND s.v_sum <> 0 THEN
            sign(s.v_sum) * CAST((2 * a.annual_c * s.v_n * 100 + abs(CAST(s.v_sum * 100 AS HUGEINT)))
                                 // (2 * abs(CAST(s.v_sum * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01
       END AS DECIMAL(10,2)) AS inventory_turns
FROM ranked r
LEFT JOIN rets t ON t.sku_id = r.sku_id
LEFT JOIN stock s ON s.sku_id = r.sku_id
LEFT JOIN annual a ON a.sku_id = r.sku_id
ORDER BY r.sku_id
