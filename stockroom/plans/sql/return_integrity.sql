-- Return lines that contradict their original sale, per rule.
WITH r AS (
    SELECT *, row_number() OVER () AS rid FROM return_lines
), checks AS (
    SELECT r.rid, count(s.transaction_id) AS matches,
           bool_and(coalesce(r.sku_id <> s.sku_id, FALSE)) AS sku_mismatch,
           bool_and(coalesce(r.customer_id <> s.customer_id, FALSE)) AS customer_mismatch,
           bool_and(coalesce(r.units_returned > s.units_shipped, FALSE)) AS units_exceed_shipped,
           bool_and(coalesce(r.return_date < s.ship_date, FALSE)) AS before_ship,
           bool_and(coalesce(r.return_value <> r.units_returned * s.unit_price, FALSE)) AS value_mismatch
    FROM r LEFT JOIN sales_history s ON s.transaction_id = r.transaction_id
    GROUP BY r.rid
), totals AS (
    SELECT count(*) FILTER (WHERE matches = 0) AS orphan_sale,
           count(*) FILTER (WHERE matches > 0 AND sku_mismatch) AS sku_mismatch,
           count(*) FILTER (WHERE matches > 0 AND customer_mismatch) AS customer_mismatch,
           count(*) FILTER (WHERE matches > 0 AND units_exceed_shipped) AS units_exceed_shipped,
           count(*) FILTER (WHERE matches > 0 AND before_ship) AS before_ship,
           count(*) FILTER (WHERE matches > 0 AND value_mismatch) AS value_mismatch
    FROM checks
)
SELECT rule, CAST(returns AS BIGINT) AS returns FROM totals
UNPIVOT (returns FOR rule IN (orphan_sale, sku_mismatch, customer_mismatch, units_exceed_shipped, before_ship, value_mismatch))
