-- One row per buying customer with revenue, activity span, breadth, returns and concentration tier.
WITH per_cust AS (
    SELECT s.customer_id, c.customer_type, sum(coalesce(s.revenue, 0)) AS revenue, count(*) AS lines,
           count(DISTINCT s.sku_id) AS distinct_skus, min(s.order_date) AS first_order, max(s.order_date) AS last_order
    FROM sales_history s JOIN customer_master c ON c.customer_id = s.customer_id
    GROUP BY s.customer_id, c.customer_type
), ranked AS (
    SELECT *,
           sum(revenue) OVER (ORDER BY revenue DESC, customer_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(revenue) OVER () AS grand
    FROM per_cust
), rets AS (
    SELECT customer_id, sum(coalesce(return_value, 0)) AS return_value FROM return_lines GROUP BY customer_id
)
SELECT r.customer_id, r.customer_type, CAST(r.revenue AS DECIMAL(22,2)) AS revenue, CAST(r.lines AS BIGINT) AS lines,
       CAST(r.distinct_skus AS BIGINT) AS distinct_skus, r.first_order, r.last_order,
       CAST(coalesce(t.return_value, 0) AS DECIMAL(22,2)) AS return_value,
       CAST(CASE WHEN r.revenue <> 0 THEN sign(coalesce(t.return_value, 0)) * sign(r.revenue)
                 * CAST((2 * abs(CAST(coalesce(t.return_value, 0) * 100 AS HUGEINT)) * 10000 + abs(CAST(r.revenue * 100 AS HUGEINT)))
                        // (2 * abs(CAST(r.revenue * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(7,2)) AS return_rate_value_pct,
       CASE WHEN grand > 0 AND running * 100 <= grand * 50 THEN 'Tier 1 - Key accounts (first 50% of revenue)'
            WHEN grand > 0 AND running * 100 <= grand * 80 THEN 'Tier 2 - Mid accounts'
            ELSE 'Tier 3 - Long tail' END AS concentration_tier
FROM ranked r LEFT JOIN rets t ON t.customer_id = r.customer_id
ORDER BY r.customer_id
