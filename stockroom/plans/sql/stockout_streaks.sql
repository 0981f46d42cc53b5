-- Runs of consecutive out-of-stock weeks per SKU: weeks out, number of runs, longest run, end of the latest run.
WITH weeks AS (
    SELECT sku_id, week_ending, max(CASE WHEN units_on_hand = 0 THEN 1 ELSE 0 END) AS out_flag
    FROM inventory_snapshot WHERE units_on_hand IS NOT NULL AND week_ending IS NOT NULL
    GROUP BY sku_id, week_ending
), out_weeks AS (
    SELECT sku_id, week_ending, CAST(floor(datediff('day', DATE '1970-01-03', week_ending) / 7) AS BIGINT) AS idx
    FROM weeks WHERE out_flag = 1
), runs AS (
    SELECT sku_id, idx - row_number() OVER (PARTITION BY sku_id ORDER BY idx) AS run,
           week_ending
    FROM out_weeks
), per_run AS (
    SELECT sku_id, run, count(*) AS len, max(week_ending) AS run_end FROM runs GROUP BY sku_id, run
), per_sku AS (
    SELECT sku_id, count(*) AS streaks, max(len) AS longest, sum(len) AS out_weeks, max(run_end) AS last_end
    FROM per_run GROUP BY sku_id
)
SELECT c.sku_id, k.category,
       CAST(coalesce(p.out_weeks, 0) AS BIGINT) AS stockout_weeks,
       CAST(coalesce(p.streaks, 0) AS BIGINT) AS streaks,
       CAST(coalesce(p.longest, 0) AS BIGINT) AS longest_streak,
       p.last_end AS last_streak_end
FROM (SELECT DISTINCT sku_id FROM weeks) c
JOIN sku_master k ON k.sku_id = c.sku_id
LEFT JOIN per_sku p ON p.sku_id = c.sku_id
