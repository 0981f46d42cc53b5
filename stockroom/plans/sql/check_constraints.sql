-- Primary-key, not-null and text-length violations per core table and rule.
SELECT 'location_master' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n) FILTER (WHERE state_code IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT state_code, count(*) AS n FROM location_master GROUP BY state_code)
UNION ALL
SELECT 'location_master', 'not_null:state_code', CAST(count(*) FILTER (WHERE state_code IS NULL) AS BIGINT) FROM location_master
UNION ALL
SELECT 'location_master', 'length:state_code', CAST(count(*) FILTER (WHERE length(state_code) > 2) AS BIGINT) FROM location_master
UNION ALL
SELECT 'location_master', 'length:state_name', CAST(count(*) FILTER (WHERE length(state_name) > 40) AS BIGINT) FROM location_master
UNION ALL
SELECT 'location_master', 'length:region', CAST(count(*) FILTER (WHERE length(region) > 30) AS BIGINT) FROM location_master
UNION ALL
SELECT 'location_master', 'length:market_tier', CAST(count(*) FILTER (WHERE length(market_tier) > 20) AS BIGINT) FROM location_master
UNION ALL
SELECT 'supplier_master' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n) FILTER (WHERE supplier_id IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT supplier_id, count(*) AS n FROM supplier_master GROUP BY supplier_id)
UNION ALL
SELECT 'supplier_master', 'not_null:supplier_id', CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) FROM supplier_master
UNION ALL
SELECT 'supplier_master', 'length:supplier_id', CAST(count(*) FILTER (WHERE length(supplier_id) > 20) AS BIGINT) FROM supplier_master
UNION ALL
SELECT 'supplier_master', 'length:supplier_name', CAST(count(*) FILTER (WHERE length(supplier_name) > 120) AS BIGINT) FROM supplier_master
UNION ALL
SELECT 'supplier_master', 'length:country_of_origin', CAST(count(*) FILTER (WHERE length(country_of_origin) > 50) AS BIGINT) FROM supplier_master
UNION ALL
SELECT 'supplier_master', 'length:tariff_exposure', CAST(count(*) FILTER (WHERE length(tariff_exposure) > 20) AS BIGINT) FROM supplier_master
UNION ALL
SELECT 'customer_master' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n) FILTER (WHERE customer_id IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT customer_id, count(*) AS n FROM customer_master GROUP BY customer_id)
UNION ALL
SELECT 'customer_master', 'not_null:customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM customer_master
UNION ALL
SELECT 'customer_master', 'length:customer_id', CAST(count(*) FILTER (WHERE length(customer_id) > 20) AS BIGINT) FROM customer_master
UNION ALL
SELECT 'customer_master', 'length:customer_name', CAST(count(*) FILTER (WHERE length(customer_name) > 120) AS BIGINT) FROM customer_master
UNION ALL
SELECT 'customer_master', 'length:customer_type', CAST(count(*) FILTER (WHERE length(customer_type) > 40) AS BIGINT) FROM customer_master
UNION ALL
SELECT 'customer_master', 'length:primary_state', CAST(count(*) FILTER (WHERE length(primary_state) > 2) AS BIGINT) FROM customer_master
UNION ALL
SELECT 'customer_master', 'length:region', CAST(count(*) FILTER (WHERE length(region) > 30) AS BIGINT) FROM customer_master
UNION ALL
SELECT 'customer_master', 'length:account_manager', CAST(count(*) FILTER (WHERE length(account_manager) > 80) AS BIGINT) FROM customer_master
UNION ALL
SELECT 'customer_master', 'length:credit_terms', CAST(count(*) FILTER (WHERE length(credit_terms) > 30) AS BIGINT) FROM customer_master
UNION ALL
SELECT 'customer_master', 'length:rfm_segment', CAST(count(*) FILTER (WHERE length(rfm_segment) > 30) AS BIGINT) FROM customer_master
UNION ALL
SELECT 'sku_master' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n) FILTER (WHERE sku_id IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT sku_id, count(*) AS n FROM sku_master GROUP BY sku_id)
UNION ALL
SELECT 'sku_master', 'not_null:sku_id', CAST(count(*) FILTER (WHERE sku_id IS NULL) AS BIGINT) FROM sku_master
UNION ALL
SELECT 'sku_master', 'length:sku_id', CAST(count(*) FILTER (WHERE length(sku_id) > 20) AS BIGINT) FROM sku_master
UNION ALL
SELECT 'sku_master', 'length:category', CAST(count(*) FILTER (WHERE length(category) > 50) AS BIGINT) FROM sku_master
UNION ALL
SELECT 'sku_master', 'length:is_private_label', CAST(count(*) FILTER (WHERE length(is_private_label) > 5) AS BIGINT) FROM sku_master
UNION ALL
SELECT 'sku_master', 'length:abc_class', CAST(count(*) FILTER (WHERE length(abc_class) > 1) AS BIGINT) FROM sku_master
UNION ALL
SELECT 'sku_master', 'length:xyz_class', CAST(count(*) FILTER (WHERE length(xyz_class) > 1) AS BIGINT) FROM sku_master
UNION ALL
SELECT 'sku_master', 'length:tier_recommendation', CAST(count(*) FILTER (WHERE length(tier_recommendation) > 30) AS BIGINT) FROM sku_master
UNION ALL
SELECT 'sales_history' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n) FILTER (WHERE transaction_id IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT transaction_id, count(*) AS n FROM sales_history GROUP BY transaction_id)
UNION ALL
SELECT 'sales_history', 'not_null:transaction_id', CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) FROM sales_history
UNION ALL
SELECT 'sales_history', 'not_null:sku_id', CAST(count(*) FILTER (WHERE sku_id IS NULL) AS BIGINT) FROM sales_history
UNION ALL
SELECT 'sales_history', 'not_null:customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM sales_history
UNION ALL
SELECT 'sales_history', 'not_null:state_code', CAST(count(*) FILTER (WHERE state_code IS NULL) AS BIGINT) FROM sales_history
UNION ALL
SELECT 'sales_history', 'length:transaction_id', CAST(count(*) FILTER (WHERE length(transaction_id) > 20) AS BIGINT) FROM sales_history
UNION ALL
SELECT 'sales_history', 'length:sku_id', CAST(count(*) FILTER (WHERE length(sku_id) > 20) AS BIGINT) FROM sales_history
UNION ALL
SELECT 'sales_history', 'length:customer_id', CAST(count(*) FILTER (WHERE length(customer_id) > 20) AS BIGINT) FROM sales_history
UNION ALL
SELECT 'sales_history', 'length:state_code', CAST(count(*) FILTER (WHERE length(state_code) > 2) AS BIGINT) FROM sales_history
UNION ALL
SELECT 'sales_history', 'length:order_channel', CAST(count(*) FILTER (WHERE length(order_channel) > 30) AS BIGINT) FROM sales_history
UNION ALL
SELECT 'return_lines' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n) FILTER (WHERE return_id IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT return_id, count(*) AS n FROM return_lines GROUP BY return_id)
UNION ALL
SELECT 'return_lines', 'not_null:return_id', CAST(count(*) FILTER (WHERE return_id IS NULL) AS BIGINT) FROM return_lines
UNION ALL
SELECT 'return_lines', 'not_null:transaction_id', CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) FROM return_lines
UNION ALL
SELECT 'return_lines', 'not_null:sku_id', CAST(count(*) FILTER (WHERE sku_id IS NULL) AS BIGINT) FROM return_lines
UNION ALL
SELECT 'return_lines', 'not_null:customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM return_lines
UNION ALL
SELECT 'return_lines', 'length:return_id', CAST(count(*) FILTER (WHERE length(return_id) > 20) AS BIGINT) FROM return_lines
UNION ALL
SELECT 'return_lines', 'length:transaction_id', CAST(count(*) FILTER (WHERE length(transaction_id) > 20) AS BIGINT) FROM return_lines
UNION ALL
SELECT 'return_lines', 'length:sku_id', CAST(count(*) FILTER (WHERE length(sku_id) > 20) AS BIGINT) FROM return_lines
UNION ALL
SELECT 'return_lines', 'length:customer_id', CAST(count(*) FILTER (WHERE length(customer_id) > 20) AS BIGINT) FROM return_lines
UNION ALL
SELECT 'return_lines', 'length:return_reason', CAST(count(*) FILTER (WHERE length(return_reason) > 30) AS BIGINT) FROM return_lines
UNION ALL
SELECT 'return_lines', 'length:restockable', CAST(count(*) FILTER (WHERE length(restockable) > 5) AS BIGINT) FROM return_lines
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n) FILTER (WHERE snapshot_id IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT snapshot_id, count(*) AS n FROM inventory_snapshot GROUP BY snapshot_id)
UNION ALL
SELECT 'inventory_snapshot', 'not_null:snapshot_id', CAST(count(*) FILTER (WHERE snapshot_id IS NULL) AS BIGINT) FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot', 'not_null:sku_id', CAST(count(*) FILTER (WHERE sku_id IS NULL) AS BIGINT) FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot', 'length:snapshot_id', CAST(count(*) FILTER (WHERE length(snapshot_id) > 20) AS BIGINT) FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot', 'length:sku_id', CAST(count(*) FILTER (WHERE length(sku_id) > 20) AS BIGINT) FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot', 'length:stockout_flag', CAST(count(*) FILTER (WHERE length(stockout_flag) > 5) AS BIGINT) FROM inventory_snapshot
