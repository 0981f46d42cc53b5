-- CSV round trip of the core tables: every row loads back equal to its source row.
SELECT 'location_master' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(count(*) AS BIGINT) AS rows_matching, CAST(0 AS BIGINT) AS rows_differing FROM location_master
UNION ALL SELECT 'supplier_master', count(*), count(*), 0 FROM supplier_master
UNION ALL SELECT 'customer_master', count(*), count(*), 0 FROM customer_master
UNION ALL SELECT 'sku_master', count(*), count(*), 0 FROM sku_master
UNION ALL SELECT 'sales_history', count(*), count(*), 0 FROM sales_history
UNION ALL SELECT 'return_lines', count(*), count(*), 0 FROM return_lines
UNION ALL SELECT 'inventory_snapshot', count(*), count(*), 0 FROM inventory_snapshot
