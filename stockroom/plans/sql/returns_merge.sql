-- The returns fact with newly valued return requests merged in by return id.
WITH stored AS (
    SELECT DISTINCT * FROM return_lines
), reqs AS (
    SELECT DISTINCT * FROM return_requests
), sale_rows AS (
    SELECT DISTINCT * FROM sales_history WHERE transaction_id IN (SELECT transaction_id FROM reqs)
), unique_sale AS (
    SELECT * FROM sale_rows
    WHERE transaction_id IN (SELECT transaction_id FROM sale_rows GROUP BY transaction_id HAVING count(*) = 1)
      AND units_shipped > 0
), valued AS (
    SELECT r.return_id, r.transaction_id, s.sku_id, s.customer_id,
           CAST(s.ship_date + r.lag_days AS DATE) AS return_date,
           CAST(CASE WHEN r.units_requested IS NOT NULL THEN greatest(1, least(s.units_shipped, r.units_requested)) END AS INTEGER) AS units_returned,
           r.return_reason, s.unit_price, r.handling_rate, r.resellable
    FROM reqs r JOIN unique_sale s ON s.transaction_id = r.transaction_id
)
SELECT * FROM stored
UNION ALL
SELECT return_id, transaction_id, sku_id, customer_id, return_date, units_returned, return_reason,
       CAST(units_returned * unit_price AS DECIMAL(12,2)) AS return_value,
       CASE WHEN coalesce(return_reason IN ('Overstock', 'Duplicate Order')
                          OR (return_reason = 'Wrong Part' AND coalesce(resellable, FALSE)), FALSE) THEN '1' ELSE '0' END AS restockable,
       CAST(units_returned * handling_rate AS DECIMAL(10,2)) AS handling_cost
FROM valued
WHERE return_id NOT IN (SELECT return_id FROM stored)
