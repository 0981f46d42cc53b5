-- One row per distinct order line with the number of its copies.
SELECT transaction_id, order_date, ship_date, sku_id, customer_id, state_code, units_ordered, units_shipped,
       unit_price, discount_pct, revenue, order_channel, CAST(count(*) AS BIGINT) AS copies
FROM sales_history
GROUP BY ALL
