-- Valued return lines from deduplicated return requests and their unambiguous, shipped sale.
WITH reqs AS (
    SELECT DISTINCT * FROM return_requests
), sale_rows AS (
    SELECT DISTINCT * FROM sales_history
    WHERE transaction_id IN (SELECT transaction_id FROM reqs)
), unique_sale AS (
    SELECT * FROM sale_rows
    WHERE transaction_id IN (SELECT transaction_id FROM sale_rows GROUP BY transaction_id HAVING count(*) = 1)
      AND units_shipped > 0
), joined AS (
    SELECT r.*, s.sku_id, s.customer_id, s.ship_date, s.units_shipped, s.unit_price,
           CASE WHEN r.units_requested IS NOT NULL
                THEN greatest(1, least(s.units_shipped, r.units_requested)) END AS units_returned
    FROM reqs r JOIN unique_sale s ON s.transaction_id = r.transaction_id
)
SELECT return_id, transaction_id, sku_id, customer_id,
       CAST(ship_date + lag_days AS DATE) AS return_date,
       CAST(units_returned AS INTEGER) AS units_returned, return_reason,
       CAST(units_returned * unit_price AS DECIMAL(12,2)) AS return_value,
       coalesce(return_reason IN ('Overstock', 'Duplicate Order')
                OR (return_reason = 'Wrong Part' AND coalesce(resellable, FALSE)), FALSE) AS restockable,
       CAST(units_returned * handling_rate AS DECIMAL(10,2)) AS handling_cost
FROM joined
