-- The mean score of each review and the six of its product before it.
-- uses: score_reviews
SELECT id, product_name, review_date, sentiment_compound,
    avg(sentiment_compound) OVER (
        PARTITION BY product_name ORDER BY row_rank ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS trailing_avg,
    row_rank AS recency_rank
FROM score_reviews
