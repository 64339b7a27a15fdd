-- The hits of three example search terms.
-- uses: clean_reviews
SELECT term, id, review_id, review_date, product_name, source, review_text
FROM clean_reviews
JOIN (VALUES ('Rip-Off'), ('CAFÉ'), ('bootsweb')) terms (term)
    ON contains(lower(review_text || product_name || source), lower(term))
