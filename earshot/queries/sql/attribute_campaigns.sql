-- The first campaign of each review's category that ran on its date.
-- uses: clean_reviews, campaign_rates
SELECT id, review_date, r.product_category, r.campaign_id AS recorded_campaign_id,
    min(c.campaign_id) AS attributed_campaign_id
FROM clean_reviews r
LEFT JOIN campaign_rates c
    ON c.product_category = r.product_category AND review_date BETWEEN first_day AND last_day
GROUP BY ALL
