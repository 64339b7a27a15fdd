-- The recorded campaign of each review against the campaigns table, counted by channel.
-- uses: clean_reviews, campaign_rates
SELECT source, finding, count(*) AS review_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY source) AS share_pct
FROM (
    SELECT source, CASE
        WHEN r.campaign_id IS NULL THEN 'uncredited'
        WHEN c.campaign_id IS NULL THEN 'unknown_campaign'
        WHEN review_date BETWEEN first_day AND last_day
            THEN if(r.product_category = c.product_category, 'consistent', 'other_category')
        ELSE if(review_date IS NULL, 'undated', 'not_running') END AS finding
    FROM clean_reviews r LEFT JOIN campaign_rates c ON c.campaign_id = r.campaign_id)
GROUP BY source, finding
