-- The reviews that each entry of the keyword and pattern lists matches.
-- uses: score_reviews, pain_rules
SELECT list_name, entry, count(id) AS review_count, avg(sentiment_compound) AS avg_sentiment,
    100 * avg((sentiment_label = 'Negative')::INTEGER) AS negative_pct
FROM (
    SELECT list_name, keyword AS entry, r.*
    FROM (
        SELECT 'theme_keywords' AS list_name, keyword FROM theme_keywords
        UNION SELECT 'aspect_keywords', keyword FROM aspect_keywords)
    LEFT JOIN score_reviews r ON contains(lower(review_text), keyword)
    UNION ALL
    SELECT 'pain_patterns', pain_point, r.*
    FROM pain_rules LEFT JOIN score_reviews r ON regexp_matches(lower(review_text), pattern))
GROUP BY list_name, entry
