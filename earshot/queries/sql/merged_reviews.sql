-- The merged reviews, all scored afresh.
-- uses: upsert_cleaned_reviews
SELECT origin, id, review_id, product_name, campaign_id, review_text, s.* EXCLUDE (text)
FROM upsert_cleaned_reviews JOIN text_scores s ON text = review_text
