-- Every product against the first seven aspects met.
-- uses: aspect_sentiment
WITH heads AS (
    SELECT aspect, row_number() OVER (ORDER BY min(place))::INTEGER AS column_no
    FROM (SELECT aspect, row_number() OVER (ORDER BY product_name, aspect) AS place FROM aspect_sentiment)
    GROUP BY aspect QUALIFY column_no <= 7)
SELECT product_name, aspect, column_no, avg_compound,
    CASE WHEN avg_compound > 0.15 THEN 'good' WHEN avg_compound < -0.15 THEN 'bad'
         WHEN avg_compound IS NOT NULL THEN 'neutral' END AS band
FROM (
    SELECT product_name, unnest((SELECT list(aspect) FROM heads)) AS aspect
    FROM (SELECT DISTINCT product_name FROM aspect_sentiment))
JOIN heads USING (aspect)
LEFT JOIN aspect_sentiment USING (product_name, aspect)
