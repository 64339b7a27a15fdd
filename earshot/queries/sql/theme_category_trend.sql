-- Each theme category's reviews per month.
-- uses: theme_mentions
SELECT review_month, theme_category, count(*) AS review_count, avg(sentiment_compound) AS avg_sentiment,
    100 * count(*) / any_value(in_month) AS share_pct
FROM (SELECT DISTINCT id, review_month, theme_category, sentiment_compound FROM theme_mentions)
JOIN (SELECT review_month, count(*) AS in_month FROM review_facts GROUP BY ALL) USING (review_month)
GROUP BY review_month, theme_category
