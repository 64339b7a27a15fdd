-- The valid messages with text, cleaned and scored.
-- uses: ingest_review_feed, text_scores
SELECT message_id, received_at, review_id, coalesce(product_name, 'Unknown Product') AS product_name,
    review_text, coalesce(rating, 3) AS rating,
    CASE WHEN review_date IS NULL THEN make_timestamp(epoch_us(received_at))::DATE
         WHEN review_date SIMILAR TO '\d{4}-\d\d-\d\d' AND review_date >= '0001'
         THEN try_cast(review_date AS DATE) END AS review_date,
    coalesce(source, 'Unknown') AS source, campaign_id, sentiment_compound, sentiment_label
FROM ingest_review_feed JOIN text_scores ON text = review_text
WHERE status = 'ok' AND review_text <> ''
