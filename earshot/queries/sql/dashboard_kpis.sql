-- The headline figures.
-- uses: review_facts, campaign_rates
SELECT count(*) AS total_reviews, coalesce(round(sum(units) / count(*)) / 10000, 0) AS avg_sentiment,
    (SELECT if(count(*) = 0, 0, max(ctr)) FROM campaign_rates) AS best_ctr,
    (SELECT if(count(*) = 0, 0, max(conversion_rate)) FROM campaign_rates) AS best_conversion
FROM review_facts
