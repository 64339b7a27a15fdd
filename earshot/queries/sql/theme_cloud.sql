-- The 50 most mentioned themes.
-- uses: review_themes
SELECT theme, row_number() OVER (ORDER BY mention_count DESC, theme)::INTEGER AS position,
    theme_category, mention_count, avg_sentiment, mention_count / max(mention_count) OVER () AS relative_weight,
    CASE WHEN avg_sentiment > 0.1 THEN 'good' WHEN avg_sentiment < -0.1 THEN 'bad' ELSE 'neutral' END AS band
FROM review_themes
QUALIFY position <= 50
