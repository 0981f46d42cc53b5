-- Customers whose stored region disagrees with the mapped region of their primary state.
WITH mapped AS (
    SELECT customer_id, primary_state, region, CASE WHEN primary_state IN ('IA','IL','IN','MI','MN','MO','OH','WI') THEN 'Midwest' WHEN primary_state IN ('CT','MA','ME','NH','NJ','NY','PA','RI','VT') THEN 'Northeast' WHEN primary_state IN ('KS','ND','NE','OK','SD') THEN 'Plains' WHEN primary_state IN ('AL','DC','DE','FL','GA','KY','MD','MS','NC','SC','TN','VA','WV') THEN 'Southeast' WHEN primary_state IN ('AZ','CO','NM','NV','TX','UT') THEN 'Southwest' WHEN primary_state IN ('AK','AR','CA','HI','ID','LA','MT','OR','WA','WY') THEN 'West' END AS mapped_region
    FROM customer_master
)
SELECT customer_id, primary_state, region, mapped_region FROM mapped
WHERE region IS DISTINCT FROM mapped_region
