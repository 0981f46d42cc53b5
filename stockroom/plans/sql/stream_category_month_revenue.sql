-- Revenue, units and lines per product category and order month over all order lines.
SELECT k.category, CAST(date_trunc('month', s.order_date) AS DATE) AS month_start,
       CAST(sum(coalesce(s.revenue, 0)) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(coalesce(s.units_shipped, 0)) AS BIGINT) AS units_shipped,
       CAST(count(*) AS BIGINT) AS lines
FROM sales_history s JOIN sku_master k ON k.sku_id = s.sku_id
WHERE s.order_date IS NOT NULL
GROUP BY 1, 2
