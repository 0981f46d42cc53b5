-- List price implied by unit cost and target gross margin, next to the stored list price.
WITH calc AS (
    SELECT sku_id, unit_cost, gross_margin_pct, list_price,
           CASE WHEN gross_margin_pct < 100 THEN
               sign(unit_cost) * CAST((2 * abs(CAST(unit_cost * 100 AS HUGEINT)) * 10000 * 100
                                       + CAST((100 - gross_margin_pct) * 10000 AS HUGEINT))
                                      // (2 * CAST((100 - gross_margin_pct) * 10000 AS HUGEINT)) AS DECIMAL(20,0)) * 0.01
           END AS list_price_calc
    FROM sku_master
)
SELECT sku_id, unit_cost, gross_margin_pct, list_price,
       CAST(list_price_calc AS DECIMAL(10,2)) AS list_price_calc,
       CAST(list_price - CAST(list_price_calc AS DECIMAL(10,2)) AS DECIMAL(11,2)) AS price_gap
FROM calc
