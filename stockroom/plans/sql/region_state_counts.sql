-- Number of locations per sales region after the region fix.
SELECT coalesce(CASE WHEN state_code IN ('IA','IL','IN','MI','MN','MO','OH','WI') THEN 'Midwest' WHEN state_code IN ('CT','MA','ME','NH','NJ','NY','PA','RI','VT') THEN 'Northeast' WHEN state_code IN ('KS','ND','NE','OK','SD') THEN 'Plains' WHEN state_code IN ('AL','DC','DE','FL','GA','KY','MD','MS','NC','SC','TN','VA','WV') THEN 'Southeast' WHEN state_code IN ('AZ','CO','NM','NV','TX','UT') THEN 'Southwest' WHEN state_code IN ('AK','AR','CA','HI','ID','LA','MT','OR','WA','WY') THEN 'West' END, region) AS region, CAST(count(*) AS BIGINT) AS states
FROM location_master
GROUP BY 1
ORDER BY 1 NULLS FIRST
