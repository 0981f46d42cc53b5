-- Final merged target: one row per transaction id that has exactly one distinct row.
WITH rows AS (SELECT DISTINCT * FROM sales_history)
SELECT * FROM rows
WHERE transaction_id IN (SELECT transaction_id FROM rows GROUP BY transaction_id HAVING count(*) = 1)
