-- The product, month and season charts of the web shop's reviews.
-- uses: review_facts, product_sentiment
WITH chosen AS (SELECT * FROM review_facts WHERE source = 'Web Shop')
SELECT 'product' AS chart, product_name, short_name, count(*) AS total_reviews,
    round(1000 * count(*) FILTER (sentiment_label = 'Positive') / count(*)) / 10 AS positive_pct,
    round(1000 * count(*) FILTER (sentiment_label = 'Negative') / count(*)) / 10 AS negative_pct,
    row_number() OVER (
        ORDER BY count(*) FILTER (sentiment_label = 'Positive') / count(*) DESC, product_name) AS position
FROM chosen JOIN product_sentiment USING (product_name)
GROUP BY product_name, short_name
UNION ALL BY NAME
SELECT 'month' AS chart, review_month, count(*) FILTER (contains(product_name, 'Ski Boots')) AS focal_reviews,
    count(*) - focal_reviews AS other_reviews, other_reviews / 5 AS other_avg
FROM chosen
GROUP BY review_month
UNION ALL BY NAME
SELECT 'season' AS chart, season, position, count(id) AS review_count,
    coalesce(round(sum(units) / (10 * count(id))) / 1000, 0) AS avg_sentiment,
    CASE WHEN avg(units) > 3000 THEN 'good' WHEN avg(units) > 0 THEN 'neutral' ELSE 'bad' END AS band
FROM (VALUES ('Winter', 1), ('Spring', 2), ('Summer', 3), ('Fall', 4)) seasons (season, position)
LEFT JOIN chosen USING (season)
GROUP BY season, position
