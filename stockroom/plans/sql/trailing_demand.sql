-- Shipped units and average daily demand per SKU over the 365 dates up to the latest order date.
WITH as_of AS (
    SELECT max(order_date) AS d FROM sales_history
), units AS (
    SELECT s.sku_id, sum(coalesce(s.units_shipped, 0)) AS units
    FROM sales_history s, as_of
    WHERE s.order_date >= CAST(as_of.d - INTERVAL 364 DAY AS DATE) AND s.order_date <= as_of.d
    GROUP BY s.sku_id
)
SELECT k.sku_id, CAST(coalesce(u.units, 0) AS BIGINT) AS trailing_units,
       CASE WHEN coalesce(u.units, 0) > 0 THEN CAST(u.units AS DOUBLE) / 364.0 ELSE 0.05 END AS avg_daily_demand
FROM sku_master k LEFT JOIN units u ON u.sku_id = k.sku_id
