-- Each campaign's conversion rate against the one before it by id.
-- uses: campaign_rates
SELECT campaign_id, campaign_name, season, conversion_rate,
    lag(conversion_rate) OVER (ORDER BY campaign_id) AS prev_conversion_rate,
    round(conversion_rate - coalesce(prev_conversion_rate, 0), 1) AS conversion_change
FROM campaign_rates
