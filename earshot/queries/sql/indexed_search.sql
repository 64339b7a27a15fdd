-- The hits of four example search terms among the merged reviews.
-- uses: upsert_cleaned_reviews
SELECT term, id, review_id, review_date, product_name, source, review_text
FROM upsert_cleaned_reviews
JOIN (VALUES ('Rip-Off'), ('CAFÉ'), ('bootsweb'), (':)')) terms (term)
    ON contains(lower(review_text || product_name || source), lower(term))
