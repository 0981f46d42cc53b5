-- Pairs of SKUs that one customer orders on one day, in 10 baskets or more.
WITH items AS (
  SELECT DISTINCT customer_id, order_date, sku_id FROM sales_history WHERE order_date IS NOT NULL
), per_sku AS (
  SELECT sku_id, count(*) AS n FROM items GROUP BY sku_id
), total AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM items)
), pairs AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS baskets
  FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.sku_id < b.sku_id
  GROUP BY a.sku_id, b.sku_id HAVING count(*) >= 10
)
SELECT sku_a, sku_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       CAST(baskets AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN per_sku a ON a.sku_id = sku_a JOIN per_sku b ON b.sku_id = sku_b CROSS JOIN total
