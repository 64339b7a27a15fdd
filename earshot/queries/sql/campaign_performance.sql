-- The campaigns numbered by start date.
-- uses: campaign_rates
SELECT campaign_id, row_number() OVER (ORDER BY start_date NULLS FIRST, campaign_id) AS position, campaign_name,
    regexp_replace(campaign_name, '[\t-\r\x85\p{Z}]*202[45][\t-\r\x85\p{Z}]*', '', 'g') AS axis_label,
    season, impressions, clicks, ctr, conversions, conversion_rate, spend
FROM campaign_rates
