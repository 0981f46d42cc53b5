-- Net margin per buying customer after cost of goods, returns and handling.
WITH earned AS (
  SELECT s.customer_id, coalesce(sum(s.revenue), 0) AS revenue,
         coalesce(sum(s.units_shipped * k.unit_cost), 0) AS cost_of_goods,
         coalesce(sum(s.revenue) FILTER (WHERE k.unit_cost IS NULL), 0) AS uncosted_revenue
  FROM sales_history s LEFT JOIN sku_master k USING (sku_id) GROUP BY s.customer_id
), lost AS (
  SELECT r.customer_id, coalesce(sum(r.return_value), 0) AS return_value, coalesce(sum(r.handling_cost), 0) AS handling_cost,
         coalesce(sum(r.units_returned * k.unit_cost) FILTER (WHERE lower(trim(r.restockable, E' \t\r\n')) IN ('1', 'true')), 0) AS restocked_cost
  FROM return_lines r LEFT JOIN sku_master k USING (sku_id) GROUP BY r.customer_id
), joined AS (
  SELECT e.customer_id, c.customer_type, e.revenue, e.cost_of_goods, e.uncosted_revenue,
         coalesce(l.return_value, 0) AS return_value, coalesce(l.handling_cost, 0) AS handling_cost, coalesce(l.restocked_cost, 0) AS restocked_cost
  FROM earned e JOIN customer_master c USING (customer_id) LEFT JOIN lost l USING (customer_id)
), margins AS (
  SELECT *, revenue - cost_of_goods - return_value - handling_cost + restocked_cost AS net_margin FROM joined
)
SELECT *, -- rounded half away from zero in whole hundredths of a percent
       CASE WHEN revenue <> 0 THEN CAST(sign(net_margin) * sign(revenue) * ((2 * abs(CAST(net_margin * 100 AS HUGEINT)) * 10000
         + abs(CAST(revenue * 100 AS HUGEINT))) // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(22,0)) * 0.01 END AS net_margin_pct
FROM margins
