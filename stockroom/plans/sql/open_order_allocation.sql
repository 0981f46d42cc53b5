-- Stock at hand promised to unshipped order lines, oldest first.
WITH counts AS (
  SELECT sku_id, week_ending, arg_max(units_on_hand, snapshot_id) AS units_on_hand
  FROM inventory_snapshot WHERE units_on_hand IS NOT NULL AND week_ending IS NOT NULL
  GROUP BY sku_id, week_ending
), latest AS (
  SELECT sku_id, max(week_ending) AS week_ending, arg_max(units_on_hand, week_ending) AS units_on_hand
  FROM counts GROUP BY sku_id
), shipped AS (
  SELECT sku_id, ship_date, units_shipped FROM (SELECT DISTINCT * FROM sales_history)
  UNION ALL
  SELECT sku_id, ship_date, units_shipped FROM (SELECT DISTINCT * FROM open_order_lines)
), stock AS (
  SELECT l.sku_id, greatest(0, l.units_on_hand - coalesce(sum(s.units_shipped), 0)) AS stock
  FROM latest l LEFT JOIN shipped s ON s.sku_id = l.sku_id AND s.ship_date > l.week_ending
  GROUP BY l.sku_id, l.units_on_hand
), queue AS (
  SELECT *, greatest(0, coalesce(units_ordered, 0)) AS wanted,
         sum(greatest(0, coalesce(units_ordered, 0))) OVER (
           PARTITION BY sku_id ORDER BY order_date NULLS LAST, transaction_id ROWS UNBOUNDED PRECEDING) AS through
  FROM open_order_lines WHERE ship_date IS NULL
), dealt AS (
  SELECT q.*, greatest(0, least(wanted, coalesce(stock, 0) - (through - wanted))) AS gets
  FROM queue q LEFT JOIN stock USING (sku_id)
)
SELECT transaction_id, sku_id, customer_id, order_date, units_ordered,
       CAST(gets AS BIGINT) AS units_allocated, CAST(wanted - gets AS BIGINT) AS units_backordered
FROM dealt
