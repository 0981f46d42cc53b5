-- Reorder point with safety stock and reorder quantity per SKU from trailing demand and lead time.
WITH as_of AS (
    SELECT max(order_date) AS d FROM sales_history
), units AS (
    SELECT s.sku_id, sum(coalesce(s.units_shipped, 0)) AS units
    FROM sales_history s, as_of
    WHERE s.order_date >= CAST(as_of.d - INTERVAL 364 DAY AS DATE) AND s.order_date <= as_of.d
    GROUP BY s.sku_id
), demand AS (
    SELECT k.sku_id, CAST(coalesce(u.units, 0) AS BIGINT) AS trailing_units,
           CASE WHEN coalesce(u.units, 0) > 0 THEN CAST(u.units AS DOUBLE) / 364.0 ELSE CAST(0.05 AS DOUBLE) END AS d
    FROM sku_master k LEFT JOIN units u ON u.sku_id = k.sku_id
)
SELECT m.sku_id, m.trailing_units, m.d AS avg_daily_demand, l.lead_days,
       CAST(ceil(m.d * l.lead_days + CAST(1.88 AS DOUBLE) * (CAST(0.6 AS DOUBLE) * m.d) * sqrt(CAST(l.lead_days AS DOUBLE))) AS BIGINT)
           AS reorder_point,
       CAST(CASE WHEN m.trailing_units > 0 THEN greatest(1, (m.trailing_units * 28 + 363) // 364) ELSE 2 END AS BIGINT)
           AS reorder_qty
FROM demand m JOIN sku_lead_times l ON l.sku_id = m.sku_id
