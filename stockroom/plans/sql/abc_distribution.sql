-- Count and revenue share of A, B and C SKUs inside each category.
WITH rev AS (
    SELECT sku_id, sum(coalesce(revenue, 0)) AS revenue FROM sales_history GROUP BY sku_id
), every_sku AS (
    SELECT k.sku_id, k.category, CAST(coalesce(r.revenue, 0) AS DECIMAL(22,2)) AS total_revenue
    FROM sku_master k LEFT JOIN rev r ON r.sku_id = k.sku_id
), ranked AS (
    SELECT *,
           sum(total_revenue) OVER (PARTITION BY category ORDER BY total_revenue DESC, sku_id ASC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(total_revenue) OVER (PARTITION BY category) AS cat_total
    FROM every_sku
), classed AS (
    SELECT category, total_revenue,
           CASE WHEN cat_total > 0 AND running * 100 <= cat_total * 80 THEN 'A'
                WHEN cat_total > 0 AND running * 100 <= cat_total * 95 THEN 'B'
                ELSE 'C' END AS abc_class
    FROM ranked
), grouped AS (
    SELECT category, abc_class, count(*) AS sku_count, sum(total_revenue) AS class_revenue
    FROM classed GROUP BY category, abc_class
), with_totals AS (
    SELECT *, sum(sku_count) OVER (PARTITION BY category) AS cat_skus,
              sum(class_revenue) OVER (PARTITION BY category) AS cat_revenue
    FROM grouped
)
SELECT category, abc_class, CAST(sku_count AS BIGINT) AS sku_count,
       CAST(CAST((2 * CAST(sku_count AS HUGEINT) * 10000 + cat_skus) // (2 * CAST(cat_skus AS HUGEINT)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(5,2)) AS pct_of_skus,
       CAST(class_revenue AS DECIMAL(22,2)) AS class_revenue,
       CAST(CASE WHEN cat_revenue > 0 THEN CAST((2 * CAST(class_revenue * 100 AS HUGEINT) * 10000 + CAST(cat_revenue * 100 AS HUGEINT))
                                                // (2 * CAST(cat_revenue * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(5,2)) AS pct_of_category_revenue
FROM with_totals
ORDER BY category NULLS FIRST, abc_class
