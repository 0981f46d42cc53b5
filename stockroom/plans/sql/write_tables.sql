-- Rows written per table by a full refresh.
SELECT 'location_master' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM location_master
UNION ALL SELECT 'supplier_master', count(*) FROM supplier_master
UNION ALL SELECT 'customer_master', count(*) FROM customer_master
UNION ALL SELECT 'sku_master', count(*) FROM sku_master
UNION ALL SELECT 'sales_history', count(*) FROM sales_history
UNION ALL SELECT 'return_lines', count(*) FROM return_lines
UNION ALL SELECT 'inventory_snapshot', count(*) FROM inventory_snapshot
UNION ALL SELECT 'return_requests', count(*) FROM return_requests
UNION ALL SELECT 'open_order_lines', count(*) FROM open_order_lines
UNION ALL SELECT 'sku_lead_times', count(*) FROM sku_lead_times
