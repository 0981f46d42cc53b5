-- Stored policy and position columns of each snapshot against their recomputation.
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
    SELECT m.sku_id, m.unit_cost, m.trailing_units,
           CAST(ceil(m.d * l.lead_days + CAST(1.88 AS DOUBLE) * (CAST(0.6 AS DOUBLE) * m.d) * sqrt(CAST(l.lead_days AS DOUBLE))) AS BIGINT)
               AS reorder_point,
           CAST(CASE WHEN m.trailing_units > 0 THEN greatest(1, (m.trailing_units * 28 + 363) // 364) ELSE 2 END AS BIGINT)
               AS reorder_qty
    FROM demand m JOIN sku_lead_times l ON l.sku_id = m.sku_id
), pos AS (
    SELECT i.*,
           CAST(CASE WHEN i.units_on_hand IS NULL OR p.reorder_point IS NULL THEN NULL
                     WHEN i.units_on_hand <= p.reorder_point THEN p.reorder_qty ELSE 0 END AS BIGINT) AS c_on_order,
           p.reorder_point AS c_point, p.reorder_qty AS c_qty,
           CAST(CASE WHEN p.trailing_units > 0 THEN
                     sign(i.units_on_hand) * CAST((2 * abs(CAST(i.units_on_hand AS HUGEINT)) * 364 * 10 + p.trailing_units)
                                                  // (2 * p.trailing_units) AS DECIMAL(20,0)) * 0.1
                     ELSE CAST(i.units_on_hand * 20 AS DECIMAL(20,0)) END AS DECIMAL(12,1)) AS c_days,
           CAST(i.units_on_hand * p.unit_cost AS DECIMAL(22,2)) AS c_value,
           i.units_on_hand = 0 AS c_stockout,
           CASE WHEN lower(regexp_replace(i.stockout_flag, '^\s+|\s+$', '', 'g')) IN ('1', 'true') THEN TRUE
                WHEN lower(regexp_replace(i.stockout_flag, '^\s+|\s+$', '', 'g')) IN ('0', 'false') THEN FALSE END AS s_flag
    FROM inventory_snapshot i JOIN policy p ON p.sku_id = i.sku_id
)
SELECT 'units_on_order' AS column_name,
       CAST(count(*) FILTER (WHERE units_on_order IS NOT NULL AND c_on_order IS NOT NULL) AS BIGINT) AS rows_compared,
       CAST(count(*) FILTER (WHERE units_on_order <> c_on_order) AS BIGINT) AS rows_differing FROM pos
UNION ALL
SELECT 'reorder_point', count(*) FILTER (WHERE reorder_point IS NOT NULL AND c_point IS NOT NULL),
       count(*) FILTER (WHERE reorder_point <> c_point) FROM pos
UNION ALL
SELECT 'reorder_qty', count(*) FILTER (WHERE reorder_qty IS NOT NULL AND c_qty IS NOT NULL),
       count(*) FILTER (WHERE reorder_qty <> c_qty) FROM pos
UNION ALL
SELECT 'inventory_value', count(*) FILTER (WHERE inventory_value IS NOT NULL AND c_value IS NOT NULL),
       count(*) FILTER (WHERE inventory_value <> c_value) FROM pos
UNION ALL
SELECT 'days_on_hand', count(*) FILTER (WHERE days_on_hand IS NOT NULL AND c_days IS NOT NULL),
       count(*) FILTER (WHERE round(days_on_hand, 1) <> c_days) FROM pos
UNION ALL
SELECT 'stockout_flag', count(*) FILTER (WHERE s_flag IS NOT NULL AND c_stockout IS NOT NULL),
       count(*) FILTER (WHERE s_flag <> c_stockout) FROM pos
