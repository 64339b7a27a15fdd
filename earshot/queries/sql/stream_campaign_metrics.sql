-- The latest versions of the reviews of each known campaign.
-- uses: stream_review_upserts
SELECT campaign_id, campaign_name, count(*) AS total_reviews, avg(sentiment_compound) AS avg_sentiment,
    round(1000 * count(*) FILTER (sentiment_label = 'Positive') / count(*)) / 10 AS positive_pct,
    round(1000 * count(*) FILTER (sentiment_label = 'Negative') / count(*)) / 10 AS negative_pct
FROM stream_review_upserts JOIN campaigns USING (campaign_id)
GROUP BY campaign_id, campaign_name
