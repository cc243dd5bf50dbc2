SELECT * FROM deliveries_explode
UNION ALL
SELECT * FROM silver_deliveries ANTI JOIN match_flatten USING (match_id)
