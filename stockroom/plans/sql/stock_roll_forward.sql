-- Change between two successive stock counts that shipments and restocked returns don't explain.
WITH counts AS (
  SELECT sku_id, week_ending, arg_max(units_on_hand, snapshot_id) AS units_on_hand
  FROM inventory_snapshot WHERE units_on_hand IS NOT NULL AND week_ending IS NOT NULL
  GROUP BY sku_id, week_ending
), pairs AS (
  SELECT sku_id, week_ending, units_on_hand AS units_counted,
         lag(week_ending) OVER w AS previous_week_ending, lag(units_on_hand) OVER w AS units_before
  FROM counts WINDOW w AS (PARTITION BY sku_id ORDER BY week_ending)
  QUALIFY previous_week_ending IS NOT NULL
), shipped AS (
  SELECT p.sku_id, p.week_ending, sum(s.units_shipped) AS units
  FROM pairs p JOIN (SELECT DISTINCT * FROM sales_history) s
    ON s.sku_id = p.sku_id AND s.ship_date > p.previous_week_ending AND s.ship_date <= p.week_ending
  GROUP BY p.sku_id, p.week_ending
), restocked AS (
  SELECT p.sku_id, p.week_ending, sum(r.units_returned) AS units
  FROM pairs p JOIN (SELECT DISTINCT * FROM return_lines) r
    ON r.sku_id = p.sku_id AND r.return_date > p.previous_week_ending AND r.return_date <= p.week_ending
  WHERE lower(trim(r.restockable, E' \t\r\n')) IN ('1', 'true')
  GROUP BY p.sku_id, p.week_ending
)
SELECT p.sku_id, p.week_ending, p.previous_week_ending, p.units_before,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_shipped, CAST(coalesce(r.units, 0) AS BIGINT) AS units_restocked,
       p.units_counted,
       CAST(p.units_counted - (p.units_before - coalesce(s.units, 0) + coalesce(r.units, 0)) AS BIGINT) AS unexplained_units
FROM pairs p LEFT JOIN shipped s USING (sku_id, week_ending) LEFT JOIN restocked r USING (sku_id, week_ending)
