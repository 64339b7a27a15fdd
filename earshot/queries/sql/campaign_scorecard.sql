-- Each campaign's cost, opinion and most reported pain point.
-- uses: pain_reports
SELECT campaign_id, spend / nullif(conversions, 0) AS cost_per_conversion,
    coalesce(reviews, 0) AS total_reviews, avg_sentiment, net_promoter, top_pain_point, recommended_action
FROM campaigns
LEFT JOIN (
    SELECT campaign_id, count(*) AS reviews, avg(sentiment_compound) AS avg_sentiment,
        avg(CASE segment_name WHEN 'Promoter' THEN 100 WHEN 'Detractor' THEN -100 ELSE 0 END) AS net_promoter
    FROM review_facts GROUP BY campaign_id) USING (campaign_id)
LEFT JOIN (
    SELECT campaign_id, pain_point AS top_pain_point, recommended_action
    FROM pain_reports GROUP BY campaign_id, pain_point, recommended_action
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, pain_point) = 1)
    USING (campaign_id)
