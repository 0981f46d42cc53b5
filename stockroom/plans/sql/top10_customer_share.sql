-- Share of revenue held by the ten largest customers.
WITH per_cust AS (
    SELECT s.customer_id, sum(coalesce(s.revenue, 0)) AS total_revenue
    FROM sales_history s JOIN customer_master c ON s.customer_id = c.customer_id
    GROUP BY s.customer_id
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_revenue DESC, customer_id ASC) AS rn FROM per_cust
), totals AS (
    SELECT count(*) AS customers,
           coalesce(sum(CASE WHEN rn <= 10 THEN total_revenue END), 0) AS top10,
           coalesce(sum(total_revenue), 0) AS grand
    FROM ranked
)
SELECT CAST(customers AS BIGINT) AS customers,
       CAST(top10 AS DECIMAL(22,2)) AS top10_revenue,
       CAST(grand AS DECIMAL(22,2)) AS grand_revenue,
       CAST(CASE WHEN grand > 0 THEN CAST((2 * CAST(top10 * 100 AS HUGEINT) * 1000000 + CAST(grand * 100 AS HUGEINT))
                                          // (2 * CAST(grand * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.0001 END
            AS DECIMAL(7,4)) AS top10_pct
FROM totals
