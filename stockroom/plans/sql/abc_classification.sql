-- A/B/C class of every SKU within its category by cumulative revenue share at 80 and 95 percent.
WITH rev AS (
    SELECT sku_id, sum(coalesce(revenue, 0)) AS revenue FROM sales_history GROUP BY sku_id
), every_sku AS (
    SELECT k.sku_id, k.category, CAST(coalesce(r.revenue, 0) AS DECIMAL(22,2)) AS total_revenue
    FROM sku_master k LEFT JOIN rev r ON r.sku_id = k.sku_id
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, sku_id ASC) AS rn,
           sum(total_revenue) OVER (PARTITION BY category ORDER BY total_revenue DESC, sku_id ASC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(total_revenue) OVER (PARTITION BY category) AS cat_total
    FROM every_sku
)
SELECT sku_id, category, total_revenue, CAST(rn AS INTEGER) AS rank_in_category,
       CAST(CASE WHEN cat_total > 0 THEN CAST((2 * CAST(running * 100 AS HUGEINT) * 1000000 + CAST(cat_total * 100 AS HUGEINT))
                                              // (2 * CAST(cat_total * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.0001 END
            AS DECIMAL(7,4)) AS cumulative_pct_in_category,
       CASE WHEN cat_total > 0 AND running * 100 <= cat_total * 80 THEN 'A'
            WHEN cat_total > 0 AND running * 100 <= cat_total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
ORDER BY category NULLS FIRST, rank_in_category
