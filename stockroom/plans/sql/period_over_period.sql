-- Year-over-year monthly revenue change per customer on the dense customer-month series.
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
           sum(coalesce(revenue, 0)) AS revenue
    FROM sales_history WHERE order_date IS NOT NULL
    GROUP BY 1, 2
), dense AS (
    SELECT m.customer_id, mo.month_start, coalesce(a.revenue, 0) AS revenue
    FROM members m CROSS JOIN months mo
    LEFT JOIN agg a ON a.customer_id = m.customer_id AND a.month_start = mo.month_start
), lagged AS (
    SELECT d.customer_id, d.month_start, d.revenue, p.revenue AS prior
    FROM dense d LEFT JOIN dense p ON p.customer_id = d.customer_id
                                  AND p.month_start = CAST(d.month_start - INTERVAL 12 MONTH AS DATE)
)
SELECT customer_id, month_start,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(prior AS DECIMAL(22,2)) AS revenue_prior_year,
       CAST(revenue - prior AS DECIMAL(22,2)) AS yoy_change,
       CAST(CASE WHEN prior > 0 THEN
            sign(revenue - prior) * CAST((2 * abs(CAST((revenue - prior) * 100 AS HUGEINT)) * 10000
                                          + CAST(prior * 100 AS HUGEINT))
                                         // (2 * CAST(prior * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.01
       END AS DECIMAL(10,2)) AS yoy_pct
FROM lagged
