-- One row per known campaign and reviewed product, or a row of zeros for a campaign without reviews.
-- uses: score_reviews, campaign_rates
SELECT campaign_id, product_name, campaign_name, product_category, season,
    coalesce(reviews, 0) AS total_reviews, coalesce(mean, 0) AS avg_sentiment,
    coalesce(round(1000 * positives / reviews) / 10, 0) AS positive_pct,
    coalesce(round(1000 * negatives / reviews) / 10, 0) AS negative_pct,
    ctr, conversion_rate,
    coalesce(round(1000 * (reviews - earlier) / earlier) / 10, 0) AS review_volume_change_pct
FROM campaign_rates
LEFT JOIN (
    SELECT campaign_id, product_name, count(*) AS reviews, avg(sentiment_compound) AS mean,
        count(*) FILTER (sentiment_label = 'Positive') AS positives,
        count(*) FILTER (sentiment_label = 'Negative') AS negatives,
        lag(count(*)) OVER (PARTITION BY product_name ORDER BY campaign_id) AS earlier
    FROM score_reviews WHERE campaign_id IS NOT NULL GROUP BY campaign_id, product_name) USING (campaign_id)
