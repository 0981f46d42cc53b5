-- Mean, population standard deviation and coefficient of variation of weekly shipped units per SKU.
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
), every_sku AS (
    SELECT k.sku_id, coalesce(p.s1, 0) AS s1, coalesce(p.s2, 0) AS s2
    FROM sku_master k LEFT JOIN per_sku p ON p.sku_id = k.sku_id
)
SELECT sku_id, CAST(s1 AS DOUBLE) / 52.0 AS mean_units,
       sqrt(CAST(52 * s2 - s1 * s1 AS DOUBLE)) / 52.0 AS std_units,
       CASE WHEN s1 <> 0 THEN (sqrt(CAST(52 * s2 - s1 * s1 AS DOUBLE)) / 52.0) / (CAST(s1 AS DOUBLE) / 52.0) END AS cv
FROM every_sku
