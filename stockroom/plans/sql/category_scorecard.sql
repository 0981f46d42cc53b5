-- One row per product category with SKU counts by ABC class, revenue, fill rate and return rate.
WITH rev AS (
    SELECT sku_id, sum(coalesce(revenue, 0)) AS revenue, sum(coalesce(units_ordered, 0)) AS ordered,
           sum(coalesce(units_shipped, 0)) AS shipped
    FROM sales_history GROUP BY sku_id
), rets AS (
    SELECT sku_id, sum(coalesce(return_value, 0)) AS return_value FROM return_lines GROUP BY sku_id
), every_sku AS (
    SELECT k.sku_id, k.category, CAST(coalesce(r.revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
           coalesce(r.ordered, 0) AS ordered, coalesce(r.shipped, 0) AS shipped, coalesce(t.return_value, 0) AS return_value
    FROM sku_master k LEFT JOIN rev r ON r.sku_id = k.sku_id LEFT JOIN rets t ON t.sku_id = k.sku_id
), ranked AS (
    SELECT *,
           sum(total_revenue) OVER (PARTITION BY category ORDER BY total_revenue DESC, sku_id ASC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(total_revenue) OVER (PARTITION BY category) AS cat_total
    FROM every_sku
), classed AS (
    SELECT *, CASE WHEN cat_total > 0 AND running * 100 <= cat_total * 80 THEN 'A'
                   WHEN cat_total > 0 AND running * 100 <= cat_total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
), grouped AS (
    SELECT category, count(*) AS skus,
           count(*) FILTER (WHERE abc_class = 'A') AS a_skus, count(*) FILTER (WHERE abc_class = 'B') AS b_skus,
           count(*) FILTER (WHERE abc_class = 'C') AS c_skus,
           sum(total_revenue) AS revenue, sum(ordered) AS units_ordered, sum(shipped) AS units_shipped,
           sum(return_value) AS return_value
    FROM classed GROUP BY category
)
SELECT category, CAST(skus AS BIGINT) AS skus, CAST(a_skus AS BIGINT) AS a_skus, CAST(b_skus AS BIGINT) AS b_skus,
       CAST(c_skus AS BIGINT) AS c_skus, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(units_ordered AS BIGINT) AS units_ordered, CAST(units_shipped AS BIGINT) AS units_shipped,
       CAST(CASE WHEN units_ordered > 0 THEN
            CAST((2 * CAST(units_shipped AS HUGEINT) * 10000 + units_ordered) // (2 * CAST(units_ordered AS HUGEINT)) AS DECIMAL(20,0)) * 0.01
       END AS DECIMAL(5,2)) AS fill_rate_pct,
       CAST(return_value AS DECIMAL(22,2)) AS return_value,
       CAST(CASE WHEN revenue <> 0 THEN sign(return_value) * sign(revenue)
                 * CAST((2 * abs(CAST(return_value * 100 AS HUGEINT)) * 10000 + abs(CAST(revenue * 100 AS HUGEINT)))
                        // (2 * abs(CAST(revenue * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(7,2)) AS return_rate_value_pct
FROM grouped
ORDER BY category NULLS FIRST
