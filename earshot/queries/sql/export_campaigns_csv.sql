-- The campaigns as they come back from CSV, where '' is null.
SELECT * REPLACE (
    nullif(campaign_id, '') AS campaign_id, nullif(campaign_name, '') AS campaign_name,
    nullif(product_category, '') AS product_category, nullif(start_date, '') AS start_date,
    nullif(end_date, '') AS end_date, nullif(season, '') AS season)
FROM campaigns
