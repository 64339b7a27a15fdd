-- The latest message of each review.
-- uses: stream_score_feed
SELECT review_id, message_id, received_at, product_name, review_text, rating, campaign_id,
    sentiment_compound, sentiment_label, count(*) OVER (PARTITION BY review_id) AS versions
FROM stream_score_feed
WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, message_id DESC) = 1
