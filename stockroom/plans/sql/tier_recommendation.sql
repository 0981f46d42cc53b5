-- Stocking tier per SKU from its ABC class (revenue within category) and XYZ class (demand stability).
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
), abc AS (
    SELECT sku_id, category, total_revenue,
           CASE WHEN cat_total > 0 AND running * 100 <= cat_total * 80 THEN 'A'
                WHEN cat_total > 0 AND running * 100 <= cat_total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
), last_week AS (
    SELECT CAST(max(order_date) + CAST(6 - dayofweek(max(order_date)) AS INTEGER) AS DATE) AS hi FROM sales_history
), weekly AS (
    SELECT s.sku_id, CAST(s.order_date + CAST(6 - dayofweek(s.order_date) AS INTEGER) AS DATE) AS wk,
           sum(coalesce(s.units_shipped, 0)) AS u
    FROM sales_history s, last_week
    WHERE s.order_date IS NOT NULL
      AND CAST(s.order_date + CAST(6 - dayofweek(s.order_date) AS INTEGER) AS DATE) BETWEEN CAST(last_week.hi - INTERVAL 357 DAY AS DATE) AND last_week.hi
    GROUP BY 1, 2
), per_sku AS (
    SELECT sku_id, CAST(sum(u) AS BIGINT) AS s1, CAST(sum(u * u) AS BIGINT) AS s2 FROM weekly GROUP BY sku_id
), xyz AS (
    SELECT k.sku_id,
           CASE WHEN coalesce(p.s1, 0) <> 0 THEN
                (sqrt(CAST(52 * p.s2 - p.s1 * p.s1 AS DOUBLE)) / 52.0) / (CAST(p.s1 AS DOUBLE) / 52.0) END AS cv
    FROM sku_master k LEFT JOIN per_sku p ON p.sku_id = k.sku_id
), classed AS (
    SELECT a.sku_id, a.category, a.total_revenue, a.abc_class,
           CASE WHEN x.cv IS NULL THEN 'Z' WHEN x.cv <= 0.5 THEN 'X' WHEN x.cv <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz_class,
           x.cv
    FROM abc a JOIN xyz x ON x.sku_id = a.sku_id
)
SELECT sku_id, category, total_revenue, abc_class, xyz_class, cv,
       CASE abc_class || xyz_class
            WHEN 'AX' THEN 'Tier 1 - Stock in every branch' WHEN 'AY' THEN 'Tier 1 - Stock in every branch'
            WHEN 'AZ' THEN 'Tier 2 - Stock regionally' WHEN 'BX' THEN 'Tier 2 - Stock regionally'
            WHEN 'BY' THEN 'Tier 2 - Stock regionally' WHEN 'BZ' THEN 'Tier 3 - Stock centrally'
            WHEN 'CX' THEN 'Tier 3 - Stock centrally' WHEN 'CY' THEN 'Tier 3 - Stock centrally'
            WHEN 'CZ' THEN 'Tier 4 - Order on demand' END AS tier_recommendation
FROM classed
