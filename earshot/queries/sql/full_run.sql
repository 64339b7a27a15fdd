-- The row count and control total of each of the nine stored tables.
-- uses: voice_tables_run, campaign_metrics
SELECT table_name, row_count, coalesce(control_total, 0)::BIGINT AS control_total
FROM (
    SELECT * FROM voice_tables_run
    UNION ALL SELECT 'raw_reviews', count(*), sum(rating) FROM raw_reviews
    UNION ALL SELECT 'campaigns', count(*), sum(clicks) FROM campaigns
    UNION ALL SELECT 'cleaned_reviews', count(*), count(*) FILTER (sentiment_label = 'Positive')
        FROM score_reviews
    UNION ALL SELECT 'campaign_metrics', count(*), sum(total_reviews) FROM campaign_metrics)
