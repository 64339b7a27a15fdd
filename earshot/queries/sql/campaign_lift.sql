-- The reviews of a campaign's category while it ran, and in as many days before.
-- uses: score_reviews, campaign_rates
SELECT c.campaign_id,
    count(*) FILTER (review_date < first_day) AS reviews_before,
    count(*) FILTER (review_date >= first_day) AS reviews_during,
    avg(sentiment_compound) FILTER (review_date < first_day) AS sentiment_before,
    avg(sentiment_compound) FILTER (review_date >= first_day) AS sentiment_during,
    100 * (reviews_during - reviews_before) / nullif(reviews_before, 0) AS volume_lift_pct
FROM campaign_rates c
LEFT JOIN score_reviews r ON r.product_category = c.product_category
    AND review_date BETWEEN first_day - (last_day - first_day + 1)::INTEGER AND last_day
WHERE first_day <= last_day
GROUP BY c.campaign_id
