-- Each product's reviews of a day and of the seven days that end with it.
-- uses: score_reviews
SELECT d.product_name, d.review_date,
    count(*) FILTER (r.review_date = d.review_date) AS day_reviews,
    avg(sentiment_compound) FILTER (r.review_date = d.review_date) AS day_sentiment,
    count(*) AS week_reviews, avg(sentiment_compound) AS week_sentiment
FROM (SELECT DISTINCT product_name, review_date FROM score_reviews) d
JOIN score_reviews r
    ON r.product_name = d.product_name AND r.review_date BETWEEN d.review_date - 6 AND d.review_date
GROUP BY ALL
