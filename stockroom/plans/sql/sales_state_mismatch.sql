-- Order lines shipped to a state other than the customer's primary state.
SELECT s.customer_id, s.state_code, c.primary_state, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(coalesce(s.revenue, 0)) AS DECIMAL(22,2)) AS revenue
FROM sales_history s JOIN customer_master c ON c.customer_id = s.customer_id
WHERE s.state_code IS DISTINCT FROM c.primary_state
GROUP BY s.customer_id, s.state_code, c.primary_state
