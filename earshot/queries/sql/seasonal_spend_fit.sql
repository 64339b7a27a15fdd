-- Campaign effort and review volume by category and season.
-- uses: review_facts
SELECT product_category, season, count(campaign_id) AS campaigns,
    coalesce(sum(spend) FILTER (spend > 0), 0) AS spend,
    round(1000 * sum(clicks + 0 * impressions) / nullif(sum(impressions + 0 * clicks), 0)) / 10 AS ctr,
    round(1000 * sum(conversions + 0 * clicks) / nullif(sum(clicks + 0 * conversions), 0)) / 10
        AS conversion_rate,
    count(id) AS reviews,
    100 * coalesce(sum(spend) FILTER (spend > 0), 0) / sum(sum(spend) FILTER (spend > 0)) OVER category
        AS spend_share_pct,
    100 * count(id) / nullif(sum(count(id)) OVER category, 0) AS reviews_share_pct
FROM (
    SELECT * FROM campaigns
    UNION ALL BY NAME
    SELECT id, product_category, if(review_date IS NOT NULL, season, NULL) AS season FROM review_facts)
GROUP BY product_category, season
WINDOW category AS (PARTITION BY product_category)
