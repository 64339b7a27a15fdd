-- The products by their share of positive reviews.
-- uses: score_reviews
SELECT product_name,
    coalesce((
        SELECT arg_max(substr(t.product_name, length(brand) + 2), length(brand))
        FROM (SELECT DISTINCT brand FROM products) WHERE starts_with(t.product_name, brand || ' ')),
        product_name) AS short_name,
    reviews AS total_reviews,
    round(1000 * positives / reviews) / 10 AS positive_pct,
    round(1000 * negatives / reviews) / 10 AS negative_pct,
    row_number() OVER (ORDER BY positives / reviews DESC, product_name) AS position
FROM (
    SELECT product_name, count(*) AS reviews, count(*) FILTER (sentiment_label = 'Positive') AS positives,
        count(*) FILTER (sentiment_label = 'Negative') AS negatives
    FROM score_reviews GROUP BY product_name) t
