-- The profile of each segment that has reviews.
-- uses: theme_mentions
WITH themes AS (
    SELECT segment_name, list(theme ORDER BY reviews DESC, theme)[1:5] AS names
    FROM (SELECT segment_name, theme, count(*) AS reviews FROM theme_mentions GROUP BY ALL) GROUP BY ALL),
favourites AS (
    SELECT segment_name, list(product_name ORDER BY reviews DESC, product_name)[1:3] AS names
    FROM (SELECT segment_name, product_name, count(*) AS reviews FROM review_facts GROUP BY ALL) GROUP BY ALL)
SELECT segment_name, count(*) AS customer_count,
    round(100 * sum(rating) / count(*)) / 100 AS avg_rating,
    round(sum(units) / count(*)) / 10000 AS avg_sentiment,
    coalesce(any_value(themes.names), []) AS top_themes, any_value(favourites.names) AS top_products,
    round(1000 * count(*) / (SELECT count(*) FROM review_facts)) / 10 AS pct_of_total
FROM review_facts LEFT JOIN themes USING (segment_name) JOIN favourites USING (segment_name)
GROUP BY segment_name
