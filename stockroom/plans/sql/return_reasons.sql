-- Lines, units, value, value share and handling cost of returns per stated reason.
WITH per_reason AS (
    SELECT return_reason, count(*) AS return_lines, sum(coalesce(units_returned, 0)) AS units_returned,
           sum(coalesce(return_value, 0)) AS return_value, sum(coalesce(handling_cost, 0)) AS handling_cost
    FROM return_lines GROUP BY return_reason
), with_total AS (
    SELECT *, sum(return_value) OVER () AS total FROM per_reason
)
SELECT return_reason, CAST(return_lines AS BIGINT) AS return_lines, CAST(units_returned AS BIGINT) AS units_returned,
       CAST(return_value AS DECIMAL(22,2)) AS return_value,
       CAST(CASE WHEN total <> 0 THEN sign(return_value) * sign(total)
                 * CAST((2 * abs(CAST(return_value * 100 AS HUGEINT)) * 10000 + abs(CAST(total * 100 AS HUGEINT)))
                        // (2 * abs(CAST(total * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(5,2)) AS pct_of_return_value,
       CAST(handling_cost AS DECIMAL(22,2)) AS handling_cost
FROM with_total
ORDER BY return_value DESC, return_reason
