-- Order lines whose stored price or revenue disagrees with list price, discount and shipped units.
WITH expected AS (
    SELECT s.unit_price, coalesce(s.units_shipped, 0) AS units,
           CAST(sign(k.list_price * (100 - s.discount_pct))
                * CAST((2 * abs(CAST(k.list_price * (100 - s.discount_pct) * 1000000 AS HUGEINT)) * 100
                        + 100 * 1000000) // (2 * 100 * 1000000) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS price
    FROM sales_history s JOIN sku_master k ON k.sku_id = s.sku_id
    WHERE k.list_price IS NOT NULL AND s.discount_pct IS NOT NULL AND s.unit_price IS NOT NULL
)
SELECT 'price_mismatch' AS rule, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum((unit_price - price) * units), 0) AS DECIMAL(22,2)) AS amount
FROM expected WHERE unit_price <> price
UNION ALL
SELECT 'revenue_mismatch', CAST(count(*) AS BIGINT),
       CAST(coalesce(sum(revenue - units_shipped * unit_price), 0) AS DECIMAL(22,2))
FROM sales_history
WHERE units_shipped IS NOT NULL AND unit_price IS NOT NULL AND revenue IS NOT NULL
  AND revenue <> units_shipped * unit_price
