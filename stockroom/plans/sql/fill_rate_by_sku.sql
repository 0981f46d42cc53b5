-- Shipped over ordered units per sold SKU, flagged against the 97 percent guardrail.
WITH per_sku AS (
    SELECT s.sku_id, k.category,
           CAST(sum(coalesce(s.units_ordered, 0)) AS BIGINT) AS units_ordered,
           CAST(sum(coalesce(s.units_shipped, 0)) AS BIGINT) AS units_shipped
    FROM sales_history s JOIN sku_master k ON s.sku_id = k.sku_id
    GROUP BY s.sku_id, k.category
)
SELECT sku_id, category, units_ordered, units_shipped,
       CAST(CASE WHEN units_ordered > 0 THEN CAST((2 * CAST(units_shipped AS HUGEINT) * 10000 + units_ordered)
                                                  // (2 * CAST(units_ordered AS HUGEINT)) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(5,2)) AS fill_rate_pct,
       CASE WHEN units_ordered > 0 AND units_shipped * 100 < units_ordered * 97 THEN 'BELOW 97% guardrail'
            ELSE 'OK' END AS guardrail_status
FROM per_sku
ORDER BY fill_rate_pct NULLS LAST, sku_id
