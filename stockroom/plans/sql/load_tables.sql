-- Rows loaded and rows breaking at least one rule per core table (no expected counts given).
SELECT 'location_master' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS expected,
       CAST(count(*) FILTER (WHERE state_code IS NULL
        OR coalesce(length(state_code) > 2, FALSE)
        OR coalesce(length(state_name) > 40, FALSE)
        OR coalesce(length(region) > 30, FALSE)
        OR coalesce(length(market_tier) > 20, FALSE)
        OR state_code IN (SELECT state_code FROM location_master WHERE state_code IS NOT NULL GROUP BY state_code HAVING count(*) > 1)) AS BIGINT) AS violations
FROM location_master
UNION ALL
SELECT 'supplier_master' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS expected,
       CAST(count(*) FILTER (WHERE supplier_id IS NULL
        OR coalesce(length(supplier_id) > 20, FALSE)
        OR coalesce(length(supplier_name) > 120, FALSE)
        OR coalesce(length(country_of_origin) > 50, FALSE)
        OR coalesce(length(tariff_exposure) > 20, FALSE)
        OR supplier_id IN (SELECT supplier_id FROM supplier_master WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1)) AS BIGINT) AS violations
FROM supplier_master
UNION ALL
SELECT 'customer_master' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS expected,
       CAST(count(*) FILTER (WHERE customer_id IS NULL
        OR coalesce(length(customer_id) > 20, FALSE)
        OR coalesce(length(customer_name) > 120, FALSE)
        OR coalesce(length(customer_type) > 40, FALSE)
        OR coalesce(length(primary_state) > 2, FALSE)
        OR coalesce(length(region) > 30, FALSE)
        OR coalesce(length(account_manager) > 80, FALSE)
        OR coalesce(length(credit_terms) > 30, FALSE)
        OR coalesce(length(rfm_segment) > 30, FALSE)
        OR customer_id IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS violations
FROM customer_master
UNION ALL
SELECT 'sku_master' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS expected,
       CAST(count(*) FILTER (WHERE sku_id IS NULL
        OR coalesce(length(sku_id) > 20, FALSE)
        OR coalesce(length(category) > 50, FALSE)
        OR coalesce(length(is_private_label) > 5, FALSE)
        OR coalesce(length(abc_class) > 1, FALSE)
        OR coalesce(length(xyz_class) > 1, FALSE)
        OR coalesce(length(tier_recommendation) > 30, FALSE)
        OR sku_id IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING count(*) > 1)) AS BIGINT) AS violations
FROM sku_master
UNION ALL
SELECT 'sales_history' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS expected,
       CAST(count(*) FILTER (WHERE transaction_id IS NULL
        OR sku_id IS NULL
        OR customer_id IS NULL
        OR state_code IS NULL
        OR coalesce(length(transaction_id) > 20, FALSE)
        OR coalesce(length(sku_id) > 20, FALSE)
        OR coalesce(length(customer_id) > 20, FALSE)
        OR coalesce(length(state_code) > 2, FALSE)
        OR coalesce(length(order_channel) > 30, FALSE)
        OR transaction_id IN (SELECT transaction_id FROM sales_history WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
        OR (sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL))
        OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL))
        OR (state_code IS NOT NULL AND state_code NOT IN (SELECT state_code FROM location_master WHERE state_code IS NOT NULL))) AS BIGINT) AS violations
FROM sales_history
UNION ALL
SELECT 'return_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS expected,
       CAST(count(*) FILTER (WHERE return_id IS NULL
        OR transaction_id IS NULL
        OR sku_id IS NULL
        OR customer_id IS NULL
        OR coalesce(length(return_id) > 20, FALSE)
        OR coalesce(length(transaction_id) > 20, FALSE)
        OR coalesce(length(sku_id) > 20, FALSE)
        OR coalesce(length(customer_id) > 20, FALSE)
        OR coalesce(length(return_reason) > 30, FALSE)
        OR coalesce(length(restockable) > 5, FALSE)
        OR return_id IN (SELECT return_id FROM return_lines WHERE return_id IS NOT NULL GROUP BY return_id HAVING count(*) > 1)
        OR (transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM sales_history WHERE transaction_id IS NOT NULL))
        OR (sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL))
        OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL))) AS BIGINT) AS violations
FROM return_lines
UNION ALL
SELECT 'inventory_snapshot' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS expected,
       CAST(count(*) FILTER (WHERE snapshot_id IS NULL
        OR sku_id IS NULL
        OR coalesce(length(snapshot_id) > 20, FALSE)
        OR coalesce(length(sku_id) > 20, FALSE)
        OR coalesce(length(stockout_flag) > 5, FALSE)
        OR snapshot_id IN (SELECT snapshot_id FROM inventory_snapshot WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id HAVING count(*) > 1)
        OR (sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL))) AS BIGINT) AS violations
FROM inventory_snapshot
