-- SKUs whose latest counted stock is at or below the derived reorder point, with quantity and value.
WITH as_of AS (
    SELECT max(order_date) AS d FROM sales_history
), units AS (
    SELECT s.sku_id, sum(coalesce(s.units_shipped, 0)) AS units
    FROM sales_history s, as_of
    WHERE s.order_date >= CAST(as_of.d - INTERVAL 364 DAY AS DATE) AND s.order_date <= as_of.d
    GROUP BY s.sku_id
), demand AS (
    SELECT k.sku_id, k.unit_cost, CAST(coalesce(u.units, 0) AS BIGINT) AS trailing_units,
           CASE WHEN coalesce(u.units, 0) > 0 THEN CAST(u.units AS DOUBLE) / 364.0 ELSE CAST(0.05 AS DOUBLE) END AS d
    FROM sku_master k LEFT JOIN units u ON u.sku_id = k.sku_id
), policy AS (
    SELECT m.sku_id, m.unit_cost,
           CAST(ceil(m.d * l.lead_days + CAST(1.88 AS DOUBLE) * (CAST(0.6 AS DOUBLE) * m.d) * sqrt(CAST(l.lead_days AS DOUBLE))) AS BIGINT)
               AS reorder_point,
           CAST(CASE WHEN m.trailing_units > 0 THEN greatest(1, (m.trailing_units * 28 + 363) // 364) ELSE 2 END AS BIGINT)
               AS reorder_qty
    FROM demand m JOIN sku_lead_times l ON l.sku_id = m.sku_id
), latest AS (
    SELECT i.sku_id, i.week_ending, i.units_on_hand, p.reorder_point, p.reorder_qty, p.unit_cost,
           row_number() OVER (PARTITION BY i.sku_id ORDER BY i.week_ending DESC, i.snapshot_id DESC) AS rn
    FROM inventory_snapshot i JOIN policy p ON p.sku_id = i.sku_id
    WHERE i.units_on_hand IS NOT NULL
)
SELECT sku_id, week_ending, units_on_hand, reorder_point, reorder_qty,
       CAST(reorder_qty * unit_cost AS DECIMAL(22,2)) AS order_value
FROM latest
WHERE rn = 1 AND reorder_point IS NOT NULL AND units_on_hand <= reorder_point
ORDER BY sku_id
