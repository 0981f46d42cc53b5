-- Every order date with the Saturday closing its Sunday-to-Saturday week and that Saturday's ISO week.
SELECT order_date,
       CAST(order_date + CAST(6 - dayofweek(order_date) AS INTEGER) AS DATE) AS week_ending,
       CAST(weekofyear(CAST(order_date + CAST(6 - dayofweek(order_date) AS INTEGER) AS DATE)) AS INTEGER) AS iso_week,
       CAST(count(*) AS BIGINT) AS lines
FROM sales_history
WHERE order_date IS NOT NULL
GROUP BY order_date
ORDER BY order_date
