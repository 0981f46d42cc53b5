-- Every distinct raw flag text per table and column with its boolean and row count.
WITH raw AS (
    SELECT 'sku_master' AS table_name, 'is_private_label' AS column_name, is_private_label AS raw_value FROM sku_master
    UNION ALL
    SELECT 'return_lines', 'restockable', restockable FROM return_lines
    UNION ALL
    SELECT 'inventory_snapshot', 'stockout_flag', stockout_flag FROM inventory_snapshot
)
SELECT table_name, column_name, raw_value,
       CASE WHEN lower(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')) IN ('1', 'true') THEN TRUE
            WHEN lower(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')) IN ('0', 'false') THEN FALSE END AS flag,
       CAST(count(*) AS BIGINT) AS rows
FROM raw
GROUP BY table_name, column_name, raw_value
