-- Weekly shipped units, lines and revenue per SKU by Saturday week ending.
SELECT sku_id, CAST(order_date + CAST(6 - dayofweek(order_date) AS INTEGER) AS DATE) AS week_ending,
       CAST(sum(coalesce(units_shipped, 0)) AS BIGINT) AS units_shipped,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(coalesce(revenue, 0)) AS DECIMAL(22,2)) AS revenue
FROM sales_history
WHERE order_date IS NOT NULL
GROUP BY 1, 2
