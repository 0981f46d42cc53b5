-- Order lines with missing or contradictory order and ship dates, per rule.
SELECT 'null_order_date' AS rule, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS rows,
       CAST(coalesce(sum(coalesce(revenue, 0)) FILTER (WHERE order_date IS NULL), 0) AS DECIMAL(22,2)) AS revenue
FROM sales_history
UNION ALL
SELECT 'null_ship_date', CAST(count(*) FILTER (WHERE ship_date IS NULL) AS BIGINT),
       CAST(coalesce(sum(coalesce(revenue, 0)) FILTER (WHERE ship_date IS NULL), 0) AS DECIMAL(22,2))
FROM sales_history
UNION ALL
SELECT 'ship_before_order', CAST(count(*) FILTER (WHERE ship_date < order_date) AS BIGINT),
       CAST(coalesce(sum(coalesce(revenue, 0)) FILTER (WHERE ship_date < order_date), 0) AS DECIMAL(22,2))
FROM sales_history
UNION ALL
SELECT 'slow_ship', CAST(count(*) FILTER (WHERE datediff('day', order_date, ship_date) > 7) AS BIGINT),
       CAST(coalesce(sum(coalesce(revenue, 0)) FILTER (WHERE datediff('day', order_date, ship_date) > 7), 0) AS DECIMAL(22,2))
FROM sales_history
