-- The negative winter reviews as they come back from CSV.
-- uses: review_facts
SELECT strftime(review_date, '%Y-%m-%d') AS date, nullif(product_name, '') AS product,
    nullif(product_category, '') AS category, rating, review_text AS review, sentiment_label AS sentiment,
    printf('%.4f', sentiment_compound) AS compound, nullif(source, '') AS source
FROM review_facts
WHERE sentiment_label = 'Negative' AND season = 'Winter'
