-- The raw rows that break a rule, with the rules that they break.
SELECT * FROM (
    SELECT id, review_id, list_filter([
        CASE WHEN review_id IS NULL THEN 'missing_id' END,
        CASE WHEN review_id IS NOT NULL AND id > min(id) OVER (PARTITION BY review_id) THEN 'repeated_id' END,
        CASE WHEN product_name IS NULL THEN 'missing_product' END,
        CASE WHEN coalesce(review_text, '') = '' THEN 'empty_text' END,
        CASE WHEN rating < 1 OR rating > 5 THEN 'bad_rating' END,
        CASE WHEN review_date IS DISTINCT FROM try_cast(review_date AS DATE)::VARCHAR
               OR length(review_date) <> 10 THEN 'bad_date' END,
        CASE WHEN campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns)
             THEN 'unknown_campaign' END
        ], lambda rule: rule IS NOT NULL) AS violations
    FROM raw_reviews)
WHERE len(violations) > 0
