-- The scored reviews as they come back from CSV, where '' is null.
-- uses: score_reviews
SELECT * REPLACE (
    nullif(review_id, '') AS review_id, nullif(customer_name, '') AS customer_name,
    nullif(product_name, '') AS product_name, nullif(product_category, '') AS product_category,
    nullif(source, '') AS source, nullif(campaign_id, '') AS campaign_id)
FROM score_reviews
