-- Unit fill rate per category plus one overall row.
WITH per_sku AS (
    SELECT k.category,
           sum(coalesce(s.units_ordered, 0)) AS units_ordered,
           sum(coalesce(s.units_shipped, 0)) AS units_shipped
    FROM sales_history s JOIN sku_master k ON s.sku_id = k.sku_id
    GROUP BY k.category
), with_total AS (
    SELECT category, FALSE AS is_overall, units_ordered, units_shipped FROM per_sku
    UNION ALL
    SELECT NULL, TRUE, sum(units_ordered), sum(units_shipped) FROM per_sku HAVING count(*) > 0
)
SELECT coalesce(category, '** OVERALL **') AS category, is_overall,
       CAST(units_ordered AS BIGINT) AS units_ordered, CAST(units_shipped AS BIGINT) AS units_shipped,
       CAST(CASE WHEN units_ordered > 0 THEN CAST((2 * CAST(units_shipped AS HUGEINT) * 10000 + units_ordered)
                                                  // (2 * CAST(units_ordered AS HUGEINT)) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(5,2)) AS fill_rate_pct,
       CASE WHEN units_ordered > 0 AND units_shipped * 100 < units_ordered * 97 THEN 'BELOW 97% guardrail'
            ELSE 'OK' END AS guardrail_status
FROM with_total
ORDER BY is_overall, fill_rate_pct NULLS LAST, category
