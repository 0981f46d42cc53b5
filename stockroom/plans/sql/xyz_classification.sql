-- X/Y/Z class per SKU from the coefficient of variation of its weekly shipped units over 52 weeks.
WITH last_week AS (
    SELECT CAST(max(order_date) + CAST(6 - dayofweek(max(order_date)) AS INTEGER) AS DATE) AS hi FROM sales_history
), weekly AS (
    SELECT s.sku_id, CAST(s.order_date + CAST(6 - dayofweek(s.order_date) AS INTEGER) AS DATE) AS wk,
           sum(coalesce(s.units_shipped, 0)) AS u
    FROM sales_history s, last_week
    WHERE s.order_date IS NOT NULL
      AND CAST(s.order_date + CAST(6 - dayofweek(s.order_date) AS INTEGER) AS DATE) BETWEEN CAST(last_week.hi - INTERVAL 357 DAY AS DATE) AND last_week.hi
    GROUP BY 1, 2
), per_sku AS (
    SELECT sku_id, CAST(sum(u) AS BIGINT) AS s1, CAST(sum(u * u) AS BIGINT) AS s2 FROM weekly GROUP BY sku_id
), stats AS (
    SELECT k.sku_id, CAST(coalesce(p.s1, 0) AS DOUBLE) / 52.0 AS mean_units,
           sqrt(CAST(52 * coalesce(p.s2, 0) - coalesce(p.s1, 0) * coalesce(p.s1, 0) AS DOUBLE)) / 52.0 AS std_units
    FROM sku_master k LEFT JOIN per_sku p ON p.sku_id = k.sku_id
), with_cv AS (
    SELECT *, CASE WHEN mean_units <> 0 THEN std_units / mean_units END AS cv FROM stats
)
SELECT sku_id, mean_units, std_units, cv,
       CASE WHEN cv IS NULL THEN 'Z' WHEN cv <= 0.5 THEN 'X' WHEN cv <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM with_cv
