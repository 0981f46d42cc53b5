-- Return rate by value and by units per category, plus an overall row.
WITH s AS (
    SELECT sku_id, sum(coalesce(revenue, 0)) AS revenue, sum(coalesce(units_shipped, 0)) AS units_sold
    FROM sales_history GROUP BY sku_id
), r AS (
    SELECT sku_id, sum(coalesce(return_value, 0)) AS return_value, sum(coalesce(units_returned, 0)) AS units_returned,
           sum(coalesce(handling_cost, 0)) AS handling_cost
    FROM return_lines GROUP BY sku_id
), per_cat AS (
    SELECT k.category,
           coalesce(sum(s.revenue), 0) AS revenue, coalesce(sum(r.return_value), 0) AS return_value,
           coalesce(sum(s.units_sold), 0) AS units_sold, coalesce(sum(r.units_returned), 0) AS units_returned,
           coalesce(sum(r.handling_cost), 0) AS handling_cost
    FROM sku_master k LEFT JOIN s ON s.sku_id = k.sku_id LEFT JOIN r ON r.sku_id = k.sku_id
    GROUP BY k.category
), with_total AS (
    SELECT category, FALSE AS is_overall, revenue, return_value, units_sold, units_returned, handling_cost FROM per_cat
    UNION ALL
    SELECT NULL, TRUE, sum(revenue), sum(return_value), sum(units_sold), sum(units_returned), sum(handling_cost)
    FROM per_cat HAVING count(*) > 0
)
SELECT coalesce(category, '** OVERALL **') AS category, is_overall,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(return_value AS DECIMAL(22,2)) AS return_value,
       CAST(CASE WHEN revenue <> 0 THEN sign(return_value) * sign(revenue)
                 * CAST((2 * abs(CAST(return_value * 100 AS HUGEINT)) * 10000 + abs(CAST(revenue * 100 AS HUGEINT)))
                        // (2 * abs(CAST(revenue * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(5,2)) AS return_rate_value_pct,
       CAST(units_sold AS BIGINT) AS units_sold,
       CAST(units_returned AS BIGINT) AS units_returned,
       CAST(CASE WHEN units_sold <> 0 THEN sign(units_returned) * sign(units_sold)
                 * CAST((2 * abs(CAST(units_returned AS HUGEINT)) * 10000 + abs(units_sold))
                        // (2 * abs(CAST(units_sold AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(5,2)) AS return_rate_unit_pct,
       CAST(handling_cost AS DECIMAL(22,2)) AS total_handling_cost
FROM with_total
ORDER BY is_overall, return_rate_value_pct DESC NULLS LAST, category
