-- SKUs whose latest count shows stock but which shipped nothing over the 365 dates up to the latest order date.
WITH as_of AS (
    SELECT max(order_date) AS d FROM sales_history
), trail AS (
    SELECT s.sku_id, sum(coalesce(s.units_shipped, 0)) AS units
    FROM sales_history s, as_of
    WHERE s.order_date >= CAST(as_of.d - INTERVAL 364 DAY AS DATE) AND s.order_date <= as_of.d
    GROUP BY s.sku_id
), latest AS (
    SELECT sku_id, week_ending, units_on_hand,
           row_number() OVER (PARTITION BY sku_id ORDER BY week_ending DESC, snapshot_id DESC) AS rn
    FROM inventory_snapshot WHERE units_on_hand IS NOT NULL
), last_order AS (
    SELECT sku_id, max(order_date) AS last_order_date FROM sales_history GROUP BY sku_id
)
SELECT l.sku_id, k.category, l.week_ending, l.units_on_hand,
       CAST(l.units_on_hand * k.unit_cost AS DECIMAL(22,2)) AS stock_value,
       o.last_order_date,
       CAST(datediff('day', o.last_order_date, (SELECT d FROM as_of)) AS INTEGER) AS days_since_last_order
FROM latest l
JOIN sku_master k ON k.sku_id = l.sku_id
LEFT JOIN trail t ON t.sku_id = l.sku_id
LEFT JOIN last_order o ON o.sku_id = l.sku_id
WHERE l.rn = 1 AND l.units_on_hand > 0 AND coalesce(t.units, 0) = 0
ORDER BY stock_value DESC NULLS LAST, l.sku_id
