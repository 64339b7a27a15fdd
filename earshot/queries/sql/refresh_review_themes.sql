-- The themes of the merged reviews, computed from scratch, with their counts from before the delivery.
-- uses: merged_reviews, theme_mentions
SELECT keyword AS theme, theme_category, count(*) AS mention_count,
    round(sum(round(sentiment_compound * 10000)) / count(*)) / 10000 AS avg_sentiment,
    first(product_name ORDER BY of_product DESC, product_name) AS product_name,
    (SELECT count(*) FROM theme_mentions earlier WHERE earlier.theme = keyword) AS previous_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY keyword, product_name) AS of_product
    FROM merged_reviews JOIN theme_keywords ON contains(lower(review_text), keyword))
GROUP BY keyword, theme_category
HAVING count(*) >= 3
