-- Share of shipped lines that come back within so many days, per category (Kaplan and Meier's estimate).
WITH bounds AS (
  SELECT max(order_date) AS as_of FROM sales_history
), lines AS (
  SELECT transaction_id, any_value(sku_id) AS sku_id, any_value(ship_date) AS ship_date, any_value(units_shipped) AS units_shipped
  FROM (SELECT DISTINCT * FROM sales_history) GROUP BY transaction_id HAVING count(*) = 1
), aged AS (
  SELECT k.category, min(r.return_date) AS back, coalesce(min(r.return_date), any_value(as_of)) - any_value(l.ship_date) AS age
  FROM lines l CROSS JOIN bounds JOIN sku_master k USING (sku_id)
  LEFT JOIN return_lines r ON r.transaction_id = l.transaction_id AND r.return_date BETWEEN l.ship_date AND as_of
  WHERE l.units_shipped > 0 AND l.ship_date <= as_of
  GROUP BY l.transaction_id, k.category
), ages AS (
  SELECT category, age, count(*) AS lines, count(back) AS returned FROM aged GROUP BY category, age
), risks AS (
  SELECT *, sum(lines) OVER (PARTITION BY category ORDER BY age DESC) AS at_risk FROM ages
), curve AS (
  SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY category ORDER BY age) AS stay FROM risks
)
SELECT category, CAST(age AS INTEGER) AS days_since_ship, CAST(at_risk AS BIGINT) AS at_risk, returned, 100 * (1 - stay) AS returned_pct
FROM curve WHERE returned > 0
