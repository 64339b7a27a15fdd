-- The numbered products and sources.
-- uses: clean_reviews
SELECT facet, option_value, row_number() OVER (PARTITION BY facet ORDER BY option_value) AS position
FROM (
    SELECT 'product' AS facet, product_name AS option_value FROM clean_reviews
    UNION SELECT 'source', source FROM clean_reviews)
