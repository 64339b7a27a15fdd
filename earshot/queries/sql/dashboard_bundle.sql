-- The size and the two ends of each section of the bundle.
-- uses: campaign_performance, theme_cloud, aspect_sentiment, pain_points, customer_segments
SELECT section, coalesce(len(entries), 0) AS record_count, entries[1] AS first_entry, entries[-1] AS last_entry
FROM (
    SELECT 'all_reviews' AS section, list(review_id ORDER BY list_place) AS entries FROM review_facts
    UNION ALL SELECT 'kpis', [NULL]
    UNION ALL SELECT 'campaign_performance', list(campaign_id ORDER BY position) FROM campaign_performance
    UNION ALL SELECT 'themes', list(theme ORDER BY position) FROM theme_cloud
    UNION ALL SELECT 'aspect_sentiment', list(product_name ORDER BY product_name) FROM aspect_sentiment
    UNION ALL SELECT 'pain_points', list(pain_point ORDER BY frequency DESC, pain_point) FROM pain_points
    UNION ALL SELECT 'segments',
        list(segment_name ORDER BY list_position(['Promoter', 'Passive', 'Detractor'], segment_name))
        FROM customer_segments)
