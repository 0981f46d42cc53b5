-- Customer revenue ranking with share, running share and a dependency tier.
WITH per_cust AS (
    SELECT s.customer_id, c.customer_name, c.customer_type, c.region,
           CAST(count(DISTINCT s.transaction_id) AS BIGINT) AS order_count,
           CAST(sum(coalesce(s.revenue, 0)) AS DECIMAL(22,2)) AS total_revenue
    FROM sales_history s JOIN customer_master c ON s.customer_id = c.customer_id
    GROUP BY s.customer_id, c.customer_name, c.customer_type, c.region
), ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY total_revenue DESC, customer_id ASC) AS revenue_rank,
           sum(total_revenue) OVER (ORDER BY total_revenue DESC, customer_id ASC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(total_revenue) OVER () AS grand
    FROM per_cust
)
SELECT CAST(revenue_rank AS BIGINT) AS revenue_rank, customer_id, customer_name, customer_type, region,
       order_count, total_revenue,
       CAST(CASE WHEN grand > 0 THEN CAST((2 * CAST(total_revenue * 100 AS HUGEINT) * 1000000 + CAST(grand * 100 AS HUGEINT))
                                          // (2 * CAST(grand * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.0001 END
            AS DECIMAL(7,4)) AS pct_of_total,
       CAST(CASE WHEN grand > 0 THEN CAST((2 * CAST(running * 100 AS HUGEINT) * 1000000 + CAST(grand * 100 AS HUGEINT))
                                          // (2 * CAST(grand * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.0001 END
            AS DECIMAL(7,4)) AS cumulative_pct,
       CASE WHEN grand > 0 AND running * 100 <= grand * 50 THEN 'Tier 1 - Key accounts (first 50% of revenue)'
            WHEN grand > 0 AND running * 100 <= grand * 80 THEN 'Tier 2 - Mid accounts'
            ELSE 'Tier 3 - Long tail' END AS concentration_tier
FROM ranked
ORDER BY revenue_rank
