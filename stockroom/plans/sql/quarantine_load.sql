-- Rows per core table and rule of a load that keeps valid rows and quarantines the rest.
WITH location_master_r AS (SELECT *, CASE WHEN state_code IS NULL THEN 'not_null' WHEN coalesce(length(state_code) > 2, FALSE) OR coalesce(length(state_name) > 40, FALSE) OR coalesce(length(region) > 30, FALSE) OR coalesce(length(market_tier) > 20, FALSE) THEN 'length' END AS r FROM location_master),
location_master_s AS (SELECT state_code, state_name, region, market_tier, registered_vehicles, population, vehicles_per_capita, actual_revenue_ly, expected_revenue, penetration_pct FROM location_master_r WHERE r IS NULL),
location_master_c AS (SELECT state_code FROM (SELECT DISTINCT * FROM location_master_s) GROUP BY state_code HAVING count(*) > 1),
location_master_g AS (SELECT state_code, state_name, region, market_tier, registered_vehicles, population, vehicles_per_capita, actual_revenue_ly, expected_revenue, penetration_pct, count(*) AS copies FROM location_master_s WHERE state_code NOT IN (SELECT state_code FROM location_master_c) GROUP BY ALL),
location_master_a AS (SELECT state_code, state_name, region, market_tier, registered_vehicles, population, vehicles_per_capita, actual_revenue_ly, expected_revenue, penetration_pct FROM location_master_g WHERE TRUE),
supplier_master_r AS (SELECT *, CASE WHEN supplier_id IS NULL THEN 'not_null' WHEN coalesce(length(supplier_id) > 20, FALSE) OR coalesce(length(supplier_name) > 120, FALSE) OR coalesce(length(country_of_origin) > 50, FALSE) OR coalesce(length(tariff_exposure) > 20, FALSE) THEN 'length' END AS r FROM supplier_master),
supplier_master_s AS (SELECT supplier_id, supplier_name, country_of_origin, lead_time_days, quality_score, tariff_exposure, min_order_qty, on_time_delivery_pct FROM supplier_master_r WHERE r IS NULL),
supplier_master_c AS (SELECT supplier_id FROM (SELECT DISTINCT * FROM supplier_master_s) GROUP BY supplier_id HAVING count(*) > 1),
supplier_master_g AS (SELECT supplier_id, supplier_name, country_of_origin, lead_time_days, quality_score, tariff_exposure, min_order_qty, on_time_delivery_pct, count(*) AS copies FROM supplier_master_s WHERE supplier_id NOT IN (SELECT supplier_id FROM supplier_master_c) GROUP BY ALL),
supplier_master_a AS (SELECT supplier_id, supplier_name, country_of_origin, lead_time_days, quality_score, tariff_exposure, min_order_qty, on_time_delivery_pct FROM supplier_master_g WHERE TRUE),
customer_master_r AS (SELECT *, CASE WHEN customer_id IS NULL THEN 'not_null' WHEN coalesce(length(customer_id) > 20, FALSE) OR coalesce(length(customer_name) > 120, FALSE) OR coalesce(length(customer_type) > 40, FALSE) OR coalesce(length(primary_state) > 2, FALSE) OR coalesce(length(region) > 30, FALSE) OR coalesce(length(account_manager) > 80, FALSE) OR coalesce(length(credit_terms) > 30, FALSE) OR coalesce(length(rfm_segment) > 30, FALSE) THEN 'length' END AS r FROM customer_master),
customer_master_s AS (SELECT customer_id, customer_name, customer_type, primary_state, region, account_manager, credit_terms, customer_since, credit_limit, rfm_segment, churn_probability FROM customer_master_r WHERE r IS NULL),
customer_master_c AS (SELECT customer_id FROM (SELECT DISTINCT * FROM customer_master_s) GROUP BY customer_id HAVING count(*) > 1),
customer_master_g AS (SELECT customer_id, customer_name, customer_type, primary_state, region, account_manager, credit_terms, customer_since, credit_limit, rfm_segment, churn_probability, count(*) AS copies FROM customer_master_s WHERE customer_id NOT IN (SELECT customer_id FROM customer_master_c) GROUP BY ALL),
customer_master_a AS (SELECT customer_id, customer_name, customer_type, primary_state, region, account_manager, credit_terms, customer_since, credit_limit, rfm_segment, churn_probability FROM customer_master_g WHERE TRUE),
sku_master_r AS (SELECT *, CASE WHEN sku_id IS NULL THEN 'not_null' WHEN coalesce(length(sku_id) > 20, FALSE) OR coalesce(length(category) > 50, FALSE) OR coalesce(length(is_private_label) > 5, FALSE) OR coalesce(length(abc_class) > 1, FALSE) OR coalesce(length(xyz_class) > 1, FALSE) OR coalesce(length(tier_recommendation) > 30, FALSE) THEN 'length' END AS r FROM sku_master),
sku_master_s AS (SELECT sku_id, category, unit_cost, list_price, gross_margin_pct, fitment_breadth, supplier_count, is_private_label, abc_class, xyz_class, composite_score, tier_recommendation FROM sku_master_r WHERE r IS NULL),
sku_master_c AS (SELECT sku_id FROM (SELECT DISTINCT * FROM sku_master_s) GROUP BY sku_id HAVING count(*) > 1),
sku_master_g AS (SELECT sku_id, category, unit_cost, list_price, gross_margin_pct, fitment_breadth, supplier_count, is_private_label, abc_class, xyz_class, composite_score, tier_recommendation, count(*) AS copies FROM sku_master_s WHERE sku_id NOT IN (SELECT sku_id FROM sku_master_c) GROUP BY ALL),
sku_master_a AS (SELECT sku_id, category, unit_cost, list_price, gross_margin_pct, fitment_breadth, supplier_count, is_private_label, abc_class, xyz_class, composite_score, tier_recommendation FROM sku_master_g WHERE TRUE),
sales_history_r AS (SELECT *, CASE WHEN transaction_id IS NULL OR sku_id IS NULL OR customer_id IS NULL OR state_code IS NULL THEN 'not_null' WHEN coalesce(length(transaction_id) > 20, FALSE) OR coalesce(length(sku_id) > 20, FALSE) OR coalesce(length(customer_id) > 20, FALSE) OR coalesce(length(state_code) > 2, FALSE) OR coalesce(length(order_channel) > 30, FALSE) THEN 'length' END AS r FROM sales_history),
sales_history_s AS (SELECT transaction_id, order_date, ship_date, sku_id, customer_id, state_code, units_ordered, units_shipped, unit_price, discount_pct, revenue, order_channel FROM sales_history_r WHERE r IS NULL),
sales_history_c AS (SELECT transaction_id FROM (SELECT DISTINCT * FROM sales_history_s) GROUP BY transaction_id HAVING count(*) > 1),
sales_history_g AS (SELECT transaction_id, order_date, ship_date, sku_id, customer_id, state_code, units_ordered, units_shipped, unit_price, discount_pct, revenue, order_channel, count(*) AS copies FROM sales_history_s WHERE transaction_id NOT IN (SELECT transaction_id FROM sales_history_c) GROUP BY ALL),
sales_history_a AS (SELECT transaction_id, order_date, ship_date, sku_id, customer_id, state_code, units_ordered, units_shipped, unit_price, discount_pct, revenue, order_channel FROM sales_history_g WHERE sku_id IN (SELECT sku_id FROM sku_master_a) AND customer_id IN (SELECT customer_id FROM customer_master_a) AND state_code IN (SELECT state_code FROM location_master_a)),
return_lines_r AS (SELECT *, CASE WHEN return_id IS NULL OR transaction_id IS NULL OR sku_id IS NULL OR customer_id IS NULL THEN 'not_null' WHEN coalesce(length(return_id) > 20, FALSE) OR coalesce(length(transaction_id) > 20, FALSE) OR coalesce(length(sku_id) > 20, FALSE) OR coalesce(length(customer_id) > 20, FALSE) OR coalesce(length(return_reason) > 30, FALSE) OR coalesce(length(restockable) > 5, FALSE) THEN 'length' END AS r FROM return_lines),
return_lines_s AS (SELECT return_id, transaction_id, sku_id, customer_id, return_date, units_returned, return_reason, return_value, restockable, handling_cost FROM return_lines_r WHERE r IS NULL),
return_lines_c AS (SELECT return_id FROM (SELECT DISTINCT * FROM return_lines_s) GROUP BY return_id HAVING count(*) > 1),
return_lines_g AS (SELECT return_id, transaction_id, sku_id, customer_id, return_date, units_returned, return_reason, return_value, restockable, handling_cost, count(*) AS copies FROM return_lines_s WHERE return_id NOT IN (SELECT return_id FROM return_lines_c) GROUP BY ALL),
return_lines_a AS (SELECT return_id, transaction_id, sku_id, customer_id, return_date, units_returned, return_reason, return_value, restockable, handling_cost FROM return_lines_g WHERE transaction_id IN (SELECT transaction_id FROM sales_history_a) AND sku_id IN (SELECT sku_id FROM sku_master_a) AND customer_id IN (SELECT customer_id FROM customer_master_a)),
inventory_snapshot_r AS (SELECT *, CASE WHEN snapshot_id IS NULL OR sku_id IS NULL THEN 'not_null' WHEN coalesce(length(snapshot_id) > 20, FALSE) OR coalesce(length(sku_id) > 20, FALSE) OR coalesce(length(stockout_flag) > 5, FALSE) THEN 'length' END AS r FROM inventory_snapshot),
inventory_snapshot_s AS (SELECT snapshot_id, week_ending, sku_id, units_on_hand, units_on_order, reorder_point, reorder_qty, days_on_hand, inventory_value, stockout_flag FROM inventory_snapshot_r WHERE r IS NULL),
inventory_snapshot_c AS (SELECT snapshot_id FROM (SELECT DISTINCT * FROM inventory_snapshot_s) GROUP BY snapshot_id HAVING count(*) > 1),
inventory_snapshot_g AS (SELECT snapshot_id, week_ending, sku_id, units_on_hand, units_on_order, reorder_point, reorder_qty, days_on_hand, inventory_value, stockout_flag, count(*) AS copies FROM inventory_snapshot_s WHERE snapshot_id NOT IN (SELECT snapshot_id FROM inventory_snapshot_c) GROUP BY ALL),
inventory_snapshot_a AS (SELECT snapshot_id, week_ending, sku_id, units_on_hand, units_on_order, reorder_point, reorder_qty, days_on_hand, inventory_value, stockout_flag FROM inventory_snapshot_g WHERE sku_id IN (SELECT sku_id FROM sku_master_a)),
counts AS (
SELECT 'location_master' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE r = 'not_null') AS rows FROM location_master_r
UNION ALL SELECT 'location_master', 'length', count(*) FILTER (WHERE r = 'length') FROM location_master_r
UNION ALL SELECT 'location_master', 'primary_key', count(*) FROM location_master_s WHERE state_code IN (SELECT state_code FROM location_master_c)
UNION ALL SELECT 'location_master', 'duplicate', coalesce(sum(copies - 1), 0) FROM location_master_g
UNION ALL SELECT 'location_master', 'foreign_key', (SELECT count(*) FROM location_master_g) - (SELECT count(*) FROM location_master_a)
UNION ALL SELECT 'location_master', 'accepted', count(*) FROM location_master_a
UNION ALL
SELECT 'supplier_master' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE r = 'not_null') AS rows FROM supplier_master_r
UNION ALL SELECT 'supplier_master', 'length', count(*) FILTER (WHERE r = 'length') FROM supplier_master_r
UNION ALL SELECT 'supplier_master', 'primary_key', count(*) FROM supplier_master_s WHERE supplier_id IN (SELECT supplier_id FROM supplier_master_c)
UNION ALL SELECT 'supplier_master', 'duplicate', coalesce(sum(copies - 1), 0) FROM supplier_master_g
UNION ALL SELECT 'supplier_master', 'foreign_key', (SELECT count(*) FROM supplier_master_g) - (SELECT count(*) FROM supplier_master_a)
UNION ALL SELECT 'supplier_master', 'accepted', count(*) FROM supplier_master_a
UNION ALL
SELECT 'customer_master' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE r = 'not_null') AS rows FROM customer_master_r
UNION ALL SELECT 'customer_master', 'length', count(*) FILTER (WHERE r = 'length') FROM customer_master_r
UNION ALL SELECT 'customer_master', 'primary_key', count(*) FROM customer_master_s WHERE customer_id IN (SELECT customer_id FROM customer_master_c)
UNION ALL SELECT 'customer_master', 'duplicate', coalesce(sum(copies - 1), 0) FROM customer_master_g
UNION ALL SELECT 'customer_master', 'foreign_key', (SELECT count(*) FROM customer_master_g) - (SELECT count(*) FROM customer_master_a)
UNION ALL SELECT 'customer_master', 'accepted', count(*) FROM customer_master_a
UNION ALL
SELECT 'sku_master' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE r = 'not_null') AS rows FROM sku_master_r
UNION ALL SELECT 'sku_master', 'length', count(*) FILTER (WHERE r = 'length') FROM sku_master_r
UNION ALL SELECT 'sku_master', 'primary_key', count(*) FROM sku_master_s WHERE sku_id IN (SELECT sku_id FROM sku_master_c)
UNION ALL SELECT 'sku_master', 'duplicate', coalesce(sum(copies - 1), 0) FROM sku_master_g
UNION ALL SELECT 'sku_master', 'foreign_key', (SELECT count(*) FROM sku_master_g) - (SELECT count(*) FROM sku_master_a)
UNION ALL SELECT 'sku_master', 'accepted', count(*) FROM sku_master_a
UNION ALL
SELECT 'sales_history' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE r = 'not_null') AS rows FROM sales_history_r
UNION ALL SELECT 'sales_history', 'length', count(*) FILTER (WHERE r = 'length') FROM sales_history_r
UNION ALL SELECT 'sales_history', 'primary_key', count(*) FROM sales_history_s WHERE transaction_id IN (SELECT transaction_id FROM sales_history_c)
UNION ALL SELECT 'sales_history', 'duplicate', coalesce(sum(copies - 1), 0) FROM sales_history_g
UNION ALL SELECT 'sales_history', 'foreign_key', (SELECT count(*) FROM sales_history_g) - (SELECT count(*) FROM sales_history_a)
UNION ALL SELECT 'sales_history', 'accepted', count(*) FROM sales_history_a
UNION ALL
SELECT 'return_lines' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE r = 'not_null') AS rows FROM return_lines_r
UNION ALL SELECT 'return_lines', 'length', count(*) FILTER (WHERE r = 'length') FROM return_lines_r
UNION ALL SELECT 'return_lines', 'primary_key', count(*) FROM return_lines_s WHERE return_id IN (SELECT return_id FROM return_lines_c)
UNION ALL SELECT 'return_lines', 'duplicate', coalesce(sum(copies - 1), 0) FROM return_lines_g
UNION ALL SELECT 'return_lines', 'foreign_key', (SELECT count(*) FROM return_lines_g) - (SELECT count(*) FROM return_lines_a)
UNION ALL SELECT 'return_lines', 'accepted', count(*) FROM return_lines_a
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE r = 'not_null') AS rows FROM inventory_snapshot_r
UNION ALL SELECT 'inventory_snapshot', 'length', count(*) FILTER (WHERE r = 'length') FROM inventory_snapshot_r
UNION ALL SELECT 'inventory_snapshot', 'primary_key', count(*) FROM inventory_snapshot_s WHERE snapshot_id IN (SELECT snapshot_id FROM inventory_snapshot_c)
UNION ALL SELECT 'inventory_snapshot', 'duplicate', coalesce(sum(copies - 1), 0) FROM inventory_snapshot_g
UNION ALL SELECT 'inventory_snapshot', 'foreign_key', (SELECT count(*) FROM inventory_snapshot_g) - (SELECT count(*) FROM inventory_snapshot_a)
UNION ALL SELECT 'inventory_snapshot', 'accepted', count(*) FROM inventory_snapshot_a
)
SELECT table_name, rule, CAST(rows AS BIGINT) AS rows FROM counts WHERE rows > 0
