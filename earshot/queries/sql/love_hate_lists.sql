-- The five best and the five worst product aspects that have a quote.
-- uses: aspect_sentiment
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY avg_compound DESC, product_name, aspect) AS place
    FROM aspect_sentiment)
SELECT 'love' AS list_name, row_number() OVER (ORDER BY place)::INTEGER AS position,
    product_name, aspect, avg_compound, left(sample_positive, 180) AS quote
FROM placed WHERE avg_compound > 0 AND sample_positive IS NOT NULL QUALIFY position <= 5
UNION ALL
SELECT 'hate', row_number() OVER (ORDER BY place DESC)::INTEGER AS position,
    product_name, aspect, avg_compound, left(sample_negative, 180)
FROM placed WHERE avg_compound < 0 AND sample_negative IS NOT NULL QUALIFY position <= 5
