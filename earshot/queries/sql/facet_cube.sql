-- The figures for every combination of the five filters.
-- uses: review_facts
SELECT product_name, sentiment_label, season, source, rating, count(*) AS review_count,
    count(*) FILTER (sentiment_compound >= 0.05) AS positive_count,
    count(*) FILTER (sentiment_compound <= -0.05) AS negative_count, avg(sentiment_compound) AS avg_sentiment
FROM review_facts
GROUP BY CUBE (product_name, sentiment_label, season, source, rating)
HAVING count(*) > 0
