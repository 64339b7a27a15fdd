-- The three metric rows with the highest click-through rate.
-- uses: campaign_metrics
SELECT row_number() OVER (ORDER BY ctr DESC NULLS LAST, campaign_id, product_name)::INTEGER AS position,
    campaign_id, product_name, campaign_name, ctr, conversion_rate
FROM campaign_metrics
QUALIFY position <= 3
