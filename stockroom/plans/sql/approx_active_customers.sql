-- Distinct buying customers per month and region (region of the ship-to state, null when unknown).
SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month_start, l.region,
       CAST(count(DISTINCT s.customer_id) AS DOUBLE) AS active_customers
FROM sales_history s LEFT JOIN location_master l ON l.state_code = s.state_code
WHERE s.order_date IS NOT NULL AND s.customer_id IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2 NULLS FIRST
