-- SKUs carrying at least one percent of all order lines, with their share in percent.
WITH per AS (
    SELECT sku_id, count(*) AS n FROM sales_history WHERE sku_id IS NOT NULL GROUP BY sku_id
), total AS (
    SELECT sum(n) AS t FROM per
)
SELECT sku_id, CAST(n AS DOUBLE) * 100.0 / CAST(t AS DOUBLE) AS line_share_est
FROM per, total
WHERE n * 100.0 >= t * 1.0
ORDER BY line_share_est DESC
