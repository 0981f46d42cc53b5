-- Price new order lines from list price and discount; ship-to state from the customer.
WITH priced AS (
    SELECT o.*, c.primary_state AS state_code,
           CAST(sign(k.list_price * (100 - o.discount_pct))
                * CAST((2 * abs(CAST(k.list_price * (100 - o.discount_pct) * 1000000 AS HUGEINT)) * 100
                        + 100 * 1000000) // (2 * 100 * 1000000) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS unit_price
    FROM open_order_lines o
    LEFT JOIN sku_master k ON k.sku_id = o.sku_id
    LEFT JOIN customer_master c ON c.customer_id = o.customer_id
)
SELECT transaction_id, order_date, ship_date, sku_id, customer_id, state_code, units_ordered, units_shipped,
       unit_price, discount_pct, CAST(units_shipped * unit_price AS DECIMAL(12,2)) AS revenue, order_channel
FROM priced
