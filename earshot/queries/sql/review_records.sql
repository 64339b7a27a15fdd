-- The reviews with all their fields as the text of one JSON object.
-- uses: review_facts
SELECT *, to_json(struct_pack(
    review_id, customer_name, product_name, product_category, review_text, rating, review_date, source,
    campaign_id, sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu, sentiment_label,
    season))::VARCHAR AS record
FROM review_facts
