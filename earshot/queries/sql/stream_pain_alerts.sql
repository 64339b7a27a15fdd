-- The 24-hour windows, one starting every six hours, with three reports of a complaint about a product.
-- uses: stream_score_feed, pain_rules
SELECT to_timestamp((slot - back) * 21600) AS window_start, product_name, pain_point,
    count(*) AS frequency, avg(abs(sentiment_compound)) AS severity_score, recommended_action
FROM (
    SELECT *, floor(epoch_us(received_at) / 21600e6) AS slot, unnest([0, 1, 2, 3]) AS back
    FROM stream_score_feed JOIN pain_rules ON regexp_matches(lower(review_text), pattern)
    WHERE sentiment_compound <= -0.05)
GROUP BY ALL
HAVING count(*) >= 3
