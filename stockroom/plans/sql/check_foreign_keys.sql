-- Child rows whose non-null foreign key has no parent, for the seven declared keys.
SELECT 'fk_sales_sku' AS constraint_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM sales_history c
WHERE c.sku_id IS NOT NULL AND c.sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL)
UNION ALL
SELECT 'fk_sales_customer', CAST(count(*) AS BIGINT) FROM sales_history c
WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'fk_sales_state', CAST(count(*) AS BIGINT) FROM sales_history c
WHERE c.state_code IS NOT NULL AND c.state_code NOT IN (SELECT state_code FROM location_master WHERE state_code IS NOT NULL)
UNION ALL
SELECT 'fk_returns_txn', CAST(count(*) AS BIGINT) FROM return_lines c
WHERE c.transaction_id IS NOT NULL AND c.transaction_id NOT IN (SELECT transaction_id FROM sales_history WHERE transaction_id IS NOT NULL)
UNION ALL
SELECT 'fk_returns_sku', CAST(count(*) AS BIGINT) FROM return_lines c
WHERE c.sku_id IS NOT NULL AND c.sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL)
UNION ALL
SELECT 'fk_returns_customer', CAST(count(*) AS BIGINT) FROM return_lines c
WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'fk_inv_sku', CAST(count(*) AS BIGINT) FROM inventory_snapshot c
WHERE c.sku_id IS NOT NULL AND c.sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL)
