-- Dense monthly revenue and line count per customer over the whole sales span.
WITH bounds AS (
    SELECT CAST(date_trunc('month', min(order_date)) AS DATE) AS lo,
           CAST(date_trunc('month', max(order_date)) AS DATE) AS hi
    FROM sales_history
), months AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM bounds
), members AS (
    SELECT DISTINCT customer_id FROM sales_history WHERE customer_id IS NOT NULL
), agg AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
           sum(coalesce(revenue, 0)) AS revenue, count(*) AS line_count
    FROM sales_history WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.customer_id, mo.month_start,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(a.line_count, 0) AS BIGINT) AS line_count
FROM members m CROSS JOIN months mo
LEFT JOIN agg a ON a.customer_id = m.customer_id AND a.month_start = mo.month_start
