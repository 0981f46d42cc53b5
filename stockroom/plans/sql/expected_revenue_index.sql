-- Expected revenue per region from its share of registered vehicles, and actual over expected.
WITH market AS (
    SELECT region, sum(registered_vehicles) AS vehicles FROM location_master GROUP BY region
), actual AS (
    SELECT l.region, sum(coalesce(s.revenue, 0)) AS actual_revenue
    FROM sales_history s JOIN location_master l ON s.state_code = l.state_code
    WHERE l.region IS NOT NULL GROUP BY l.region
), joined AS (
    SELECT a.region, a.actual_revenue, m.vehicles,
           sum(a.actual_revenue) OVER () AS total_rev, sum(m.vehicles) OVER () AS total_veh
    FROM actual a JOIN market m ON a.region = m.region
)
SELECT region, CAST(actual_revenue AS DECIMAL(22,2)) AS actual_revenue, CAST(vehicles AS BIGINT) AS registered_vehicles,
       CAST(CASE WHEN total_veh <> 0 THEN CAST((2 * CAST(vehicles AS HUGEINT) * 1000000 + total_veh) // (2 * CAST(total_veh AS HUGEINT))
                                               AS DECIMAL(20,0)) * 0.0001 END AS DECIMAL(7,4)) AS market_share_pct,
       CAST(CASE WHEN total_veh <> 0 THEN sign(total_rev) * CAST((2 * abs(CAST(total_rev * 100 AS HUGEINT)) * vehicles + total_veh)
                                                                 // (2 * CAST(total_veh AS HUGEINT)) AS DECIMAL(24,0)) * 0.01 END
            AS DECIMAL(22,2)) AS expected_revenue,
       CAST(CASE WHEN total_rev * vehicles <> 0 THEN
            sign(actual_revenue) * sign(total_rev) * CAST((2 * abs(CAST(actual_revenue * 100 AS HUGEINT)) * total_veh * 100 * 100
                                                           + abs(CAST(total_rev * 100 AS HUGEINT)) * vehicles)
                                                          // (2 * abs(CAST(total_rev * 100 AS HUGEINT)) * vehicles) AS DECIMAL(20,0)) * 0.01
       END AS DECIMAL(12,2)) AS penetration_index
FROM joined
ORDER BY region
