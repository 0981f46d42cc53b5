-- Each order channel's share of monthly revenue and lines.
WITH per AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, order_channel,
           sum(coalesce(revenue, 0)) AS revenue, count(*) AS lines
    FROM sales_history WHERE order_date IS NOT NULL
    GROUP BY 1, 2
), totals AS (
    SELECT *, sum(revenue) OVER (PARTITION BY month_start) AS m_rev, sum(lines) OVER (PARTITION BY month_start) AS m_lines
    FROM per
)
SELECT month_start, order_channel, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(lines AS BIGINT) AS lines,
       CAST(CASE WHEN m_rev <> 0 THEN sign(revenue) * sign(m_rev)
                 * CAST((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(m_rev * 100 AS HUGEINT)))
                        // (2 * abs(CAST(m_rev * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(5,2)) AS pct_of_month_revenue,
       CAST(CAST((2 * CAST(lines AS HUGEINT) * 10000 + m_lines) // (2 * CAST(m_lines AS HUGEINT)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(5,2)) AS pct_of_month_lines
FROM totals
ORDER BY month_start, order_channel NULLS FIRST
