-- The scores of the merged reviews.
-- uses: merged_reviews
SELECT * EXCLUDE (product_name, campaign_id, review_text) FROM merged_reviews
