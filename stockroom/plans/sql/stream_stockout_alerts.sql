-- One alert per SKU and week with a zero stock count, with the smallest such snapshot id.
SELECT sku_id, week_ending, min(snapshot_id) AS first_snapshot_id
FROM inventory_snapshot
WHERE units_on_hand = 0
GROUP BY sku_id, week_ending
