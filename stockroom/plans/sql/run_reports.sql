-- Rows each of the eleven reports gives on the core tables.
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
    SELECT category, CASE WHEN cat_total > 0 AND running * 100 <= cat_total * 80 THEN 'A'
                          WHEN cat_total > 0 AND running * 100 <= cat_total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
), sold AS (
    SELECT DISTINCT s.sku_id, k.category FROM sales_history s JOIN sku_master k ON k.sku_id = s.sku_id
), months AS (
    SELECT date_diff('month', date_trunc('month', min(order_date)), date_trunc('month', max(order_date))) + 1 AS n
    FROM sales_history
)
SELECT 'revenue_trend' AS report_name,
       CAST((SELECT count(DISTINCT category) FROM sku_master WHERE category IS NOT NULL) * coalesce((SELECT n FROM months), 0) AS BIGINT) AS rows_written
UNION ALL SELECT 'sku_pareto', CAST(count(*) AS BIGINT) FROM sold
UNION ALL SELECT 'customer_concentration', CAST(count(DISTINCT s.customer_id) AS BIGINT)
          FROM sales_history s JOIN customer_master c ON c.customer_id = s.customer_id
UNION ALL SELECT 'regional_penetration', CAST(count(DISTINCT l.region) AS BIGINT)
          FROM sales_history s JOIN location_master l ON l.state_code = s.state_code
UNION ALL SELECT 'abc_classification', CAST(count(*) AS BIGINT) FROM sku_master
UNION ALL SELECT 'abc_distribution', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT category, abc_class FROM classed)
UNION ALL SELECT 'inventory_turns', CAST(count(*) AS BIGINT) FROM sku_master
UNION ALL SELECT 'fill_rate_by_sku', CAST(count(*) AS BIGINT) FROM sold
UNION ALL SELECT 'fill_rate_by_category', CAST(count(*) AS BIGINT) + CASE WHEN count(*) > 0 THEN 1 ELSE 0 END
          FROM (SELECT DISTINCT category FROM sold)
UNION ALL SELECT 'return_rate_by_category', CAST(count(*) AS BIGINT) + CASE WHEN count(*) > 0 THEN 1 ELSE 0 END
          FROM (SELECT DISTINCT category FROM sku_master)
UNION ALL SELECT 'return_reasons', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT return_reason FROM return_lines)
