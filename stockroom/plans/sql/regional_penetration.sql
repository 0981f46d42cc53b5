-- Revenue per thousand registered vehicles by sales region, ranked.
WITH market AS (
    SELECT region, sum(registered_vehicles) AS vehicles, sum(population) AS population
    FROM location_master GROUP BY region
), actual AS (
    SELECT l.region, sum(coalesce(s.revenue, 0)) AS actual_revenue
    FROM sales_history s JOIN location_master l ON s.state_code = l.state_code
    WHERE l.region IS NOT NULL
    GROUP BY l.region
), joined AS (
    SELECT a.region, a.actual_revenue, m.vehicles, m.population,
           sum(a.actual_revenue) OVER () AS total
    FROM actual a JOIN market m ON a.region = m.region
)
SELECT region,
       CAST(actual_revenue AS DECIMAL(22,2)) AS actual_revenue,
       CAST(vehicles AS BIGINT) AS registered_vehicles,
       CAST(population AS BIGINT) AS population,
       CAST(CASE WHEN total > 0 THEN CAST((2 * CAST(actual_revenue * 100 AS HUGEINT) * 1000000 + CAST(total * 100 AS HUGEINT))
                                          // (2 * CAST(total * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.0001 END
            AS DECIMAL(7,4)) AS pct_of_total_revenue,
       CAST(CASE WHEN vehicles > 0 THEN CAST((2 * CAST(actual_revenue * 100 AS HUGEINT) * 1000 + CAST(vehicles AS HUGEINT))
                                             // (2 * CAST(vehicles AS HUGEINT)) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(12,2)) AS revenue_per_1k_vehicles,
       CAST(rank() OVER (ORDER BY CASE WHEN vehicles > 0 THEN CAST(actual_revenue * 100 AS HUGEINT) * 1000 * 1000000000000000000
                                                              // CAST(vehicles AS HUGEINT) END DESC NULLS LAST) AS INTEGER)
            AS penetration_rank
FROM joined
ORDER BY penetration_rank, region
