-- The product table with abc_class replaced by the computed ABC class.
WITH rev AS (
    SELECT sku_id, sum(coalesce(revenue, 0)) AS revenue FROM sales_history GROUP BY sku_id
), every_sku AS (
    SELECT k.sku_id, k.category, CAST(coalesce(r.revenue, 0) AS DECIMAL(22,2)) AS total_revenue
    FROM sku_master k LEFT JOIN rev r ON r.sku_id = k.sku_id
), ranked AS (
    SELECT *,
           sum(total_revenue) OVER (PARTITION BY category ORDER BY total_revenue DESC, sku_id ASC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(total_revenue) OVER (PARTITION BY category) AS cat_total
    FROM every_sku
), classed AS (
    SELECT sku_id, CASE WHEN cat_total > 0 AND running * 100 <= cat_total * 80 THEN 'A'
                        WHEN cat_total > 0 AND running * 100 <= cat_total * 95 THEN 'B' ELSE 'C' END AS new_class
    FROM ranked
)
SELECT k.sku_id, k.category, k.unit_cost, k.list_price, k.gross_margin_pct, k.fitment_breadth, k.supplier_count,
       k.is_private_label, c.new_class AS abc_class, k.xyz_class, k.composite_score, k.tier_recommendation
FROM sku_master k JOIN classed c ON c.sku_id = k.sku_id
