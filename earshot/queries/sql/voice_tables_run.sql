-- The row count and control total of each voice table.
-- uses: review_themes, aspect_sentiment, pain_points, keyword_frequency, customer_segments
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'review_themes' AS table_name, count(*) AS row_count, sum(mention_count) AS total FROM review_themes
    UNION ALL SELECT 'aspect_sentiment', count(*), sum(positive_mentions + negative_mentions + neutral_mentions)
        FROM aspect_sentiment
    UNION ALL SELECT 'pain_points', count(*), sum(frequency) FROM pain_points
    UNION ALL SELECT 'keyword_frequency', count(*), sum(frequency) FROM keyword_frequency
    UNION ALL SELECT 'customer_segments', count(*), sum(customer_count) FROM customer_segments)
