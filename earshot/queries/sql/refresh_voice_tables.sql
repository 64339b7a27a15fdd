-- The five voice tables of the merged reviews, computed from scratch and listed together.
-- uses: upsert_cleaned_reviews, refresh_review_themes, text_words, pain_rules
WITH facts AS (
    SELECT m.*, rating, round(m.sentiment_compound * 10000)::BIGINT AS units,
        2 * row_rank + (origin = 'stored')::INT AS turn,
        CASE WHEN rating >= 4 AND m.sentiment_compound >= 0.05 THEN 'Promoter'
             WHEN rating <= 2 OR m.sentiment_compound <= -0.05 THEN 'Detractor' ELSE 'Passive' END AS segment_name
    FROM merged_reviews m JOIN upsert_cleaned_reviews USING (origin, id)),
aspects AS (
    SELECT aspect AS entry, product_name,
        count(*) FILTER (sentiment_label = 'Positive') AS positive_mentions,
        count(*) FILTER (sentiment_label = 'Negative') AS negative_mentions,
        count(*) FILTER (sentiment_label = 'Neutral') AS neutral_mentions,
        round(sum(units) / count(*)) / 10000 AS avg_compound,
        arg_min(left(review_text, 200), turn) FILTER (sentiment_label = 'Positive') AS sample_positive,
        arg_min(left(review_text, 200), turn) FILTER (sentiment_label = 'Negative') AS sample_negative
    FROM (SELECT DISTINCT facts.*, aspect FROM facts JOIN aspect_keywords ON contains(lower(review_text), keyword))
    GROUP BY aspect, product_name HAVING count(*) >= 2),
pains AS (
    SELECT pain_point AS entry, first(r.product_name ORDER BY of_product DESC, r.product_name) AS product_name,
        count(*) AS frequency, round(sum(abs(units)) / count(*)) / 10000 AS severity_score,
        first(left(review_text, 250) ORDER BY r.product_name, turn) AS sample_verbatim, recommended_action
    FROM (
        SELECT *, count(*) OVER (PARTITION BY pain_point, product_name) AS of_product
        FROM facts JOIN pain_rules ON regexp_matches(lower(review_text), pattern) WHERE sentiment_compound <= -0.05) r
    GROUP BY pain_point, recommended_action HAVING count(*) >= 2),
worded AS (SELECT origin, id, units, tokens, bigrams FROM facts JOIN text_words ON text = review_text),
keywords AS (
    (SELECT entry, sum(uses)::BIGINT AS frequency, round(sum(units) / count(*)) / 10000 AS avg_sentiment, 0 AS is_bigram
     FROM (SELECT *, count(*) AS uses FROM (SELECT origin, id, units, unnest(tokens) AS entry FROM worded) GROUP BY ALL)
     GROUP BY entry ORDER BY frequency DESC, entry LIMIT 80)
    UNION ALL
    (SELECT entry, count(*) AS frequency, 0, 1 FROM (SELECT unnest(bigrams) AS entry FROM worded)
     GROUP BY entry ORDER BY frequency DESC, entry LIMIT 40)),
segment_themes AS (
    SELECT segment_name, list(keyword ORDER BY reviews DESC, keyword)[1:5] AS names
    FROM (
        SELECT segment_name, keyword, count(*) AS reviews
        FROM facts JOIN theme_keywords ON contains(lower(review_text), keyword) GROUP BY ALL)
    GROUP BY ALL),
segment_products AS (
    SELECT segment_name, list(product_name ORDER BY reviews DESC, product_name)[1:3] AS names
    FROM (SELECT segment_name, product_name, count(*) AS reviews FROM facts GROUP BY ALL) GROUP BY ALL),
segments AS (
    SELECT segment_name AS entry, count(*) AS customer_count, round(100 * sum(rating) / count(*)) / 100 AS avg_rating,
        round(sum(units) / count(*)) / 10000 AS avg_sentiment,
        coalesce(any_value(t.names), []) AS top_themes, any_value(p.names) AS top_products,
        round(1000 * count(*) / (SELECT count(*) FROM facts)) / 10 AS pct_of_total
    FROM facts LEFT JOIN segment_themes t USING (segment_name) JOIN segment_products p USING (segment_name)
    GROUP BY segment_name)
SELECT 'review_themes' AS table_name, theme AS entry, product_name, theme_category, mention_count, avg_sentiment
FROM refresh_review_themes
UNION ALL BY NAME SELECT 'aspect_sentiment' AS table_name, * FROM aspects
UNION ALL BY NAME SELECT 'pain_points' AS table_name, * FROM pains
UNION ALL BY NAME SELECT 'keyword_frequency' AS table_name, * FROM keywords
UNION ALL BY NAME SELECT 'customer_segments' AS table_name, * FROM segments
