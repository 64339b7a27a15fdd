-- The top theme and pain point, and the promoter and detractor shares.
-- uses: review_themes, pain_points, customer_segments
SELECT
    coalesce((SELECT theme FROM review_themes ORDER BY mention_count DESC, theme LIMIT 1), '-') AS top_theme,
    coalesce((SELECT pain_point FROM pain_points ORDER BY frequency DESC, pain_point LIMIT 1), '-')
        AS top_pain_point,
    coalesce(max(customer_count) FILTER (segment_name = 'Promoter'), 0) AS promoter_count,
    coalesce(max(pct_of_total) FILTER (segment_name = 'Promoter'), 0) AS promoter_pct,
    coalesce(max(customer_count) FILTER (segment_name = 'Detractor'), 0) AS detractor_count,
    coalesce(max(pct_of_total) FILTER (segment_name = 'Detractor'), 0) AS detractor_pct
FROM customer_segments
