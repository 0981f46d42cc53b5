-- Unfilled units per SKU by whether it was out of stock in the week of the order.
WITH weeks AS (
  SELECT sku_id, week_ending, bool_or(units_on_hand = 0) AS is_out
  FROM inventory_snapshot WHERE units_on_hand IS NOT NULL GROUP BY sku_id, week_ending
), short AS (
  SELECT sku_id, units_ordered - units_shipped AS units, unit_price,
         order_date + CAST(6 - dayofweek(order_date) AS INTEGER) AS week_ending
  FROM sales_history WHERE units_ordered > units_shipped
)
SELECT k.sku_id, k.category, CAST(sum(units) AS BIGINT) AS unfilled_units,
       CAST(coalesce(sum(units) FILTER (WHERE is_out), 0) AS BIGINT) AS out_of_stock_units,
       CAST(coalesce(sum(units) FILTER (WHERE NOT is_out), 0) AS BIGINT) AS in_stock_units,
       CAST(coalesce(sum(units) FILTER (WHERE is_out IS NULL), 0) AS BIGINT) AS uncounted_units,
       coalesce(sum(units * unit_price), 0) AS unfilled_value
FROM short JOIN sku_master k USING (sku_id) LEFT JOIN weeks w ON w.sku_id = short.sku_id AND w.week_ending = short.week_ending
GROUP BY k.sku_id, k.category
