-- The messages of each UTC day and channel.
-- uses: stream_score_feed
SELECT received_day, source, count(*) AS messages,
    count(*) FILTER (sentiment_label = 'Positive') AS positive_count,
    count(*) FILTER (sentiment_label = 'Negative') AS negative_count,
    avg(sentiment_compound) AS avg_sentiment, count(*) FILTER (review_date < received_day - 7) AS late_count
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_day FROM stream_score_feed)
GROUP BY received_day, source
