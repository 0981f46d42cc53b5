-- Each state's share of its region's sales revenue and of all located revenue.
WITH per_state AS (
    SELECT s.state_code, l.region, sum(coalesce(s.revenue, 0)) AS revenue
    FROM sales_history s JOIN location_master l ON s.state_code = l.state_code
    GROUP BY s.state_code, l.region
), totals AS (
    SELECT *, sum(revenue) OVER (PARTITION BY region) AS region_total, sum(revenue) OVER () AS grand
    FROM per_state
)
SELECT state_code, region, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CASE WHEN region_total <> 0 THEN sign(revenue) * sign(region_total)
                 * CAST((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(region_total * 100 AS HUGEINT)))
                        // (2 * abs(CAST(region_total * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(5,2)) AS pct_of_region,
       CAST(CASE WHEN grand <> 0 THEN sign(revenue) * sign(grand)
                 * CAST((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(grand * 100 AS HUGEINT)))
                        // (2 * abs(CAST(grand * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(5,2)) AS pct_of_total
FROM totals
