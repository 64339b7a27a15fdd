-- The runs of three or more negative messages about a product, at most 30 minutes apart.
-- uses: stream_score_feed
WITH marked AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER arrival + INTERVAL 30 MINUTE, true) AS opens
    FROM stream_score_feed WHERE sentiment_label = 'Negative'
    WINDOW arrival AS (PARTITION BY product_name ORDER BY received_at, message_id))
SELECT product_name, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) AS messages, avg(sentiment_compound) AS avg_sentiment
FROM (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY product_name ORDER BY received_at, message_id) AS burst
    FROM marked)
GROUP BY product_name, burst
HAVING count(*) >= 3
