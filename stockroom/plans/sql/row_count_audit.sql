-- Loaded row counts of the core tables; no expected counts are given.
SELECT 'location_master' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS expected FROM location_master
UNION ALL SELECT 'supplier_master', count(*), NULL FROM supplier_master
UNION ALL SELECT 'customer_master', count(*), NULL FROM customer_master
UNION ALL SELECT 'sku_master', count(*), NULL FROM sku_master
UNION ALL SELECT 'sales_history', count(*), NULL FROM sales_history
UNION ALL SELECT 'return_lines', count(*), NULL FROM return_lines
UNION ALL SELECT 'inventory_snapshot', count(*), NULL FROM inventory_snapshot
