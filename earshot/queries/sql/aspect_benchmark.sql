-- Each listed aspect of each product, against the same aspect of the category's other products.
-- uses: aspect_mentions
SELECT p.product_name, p.aspect, p.product_category,
    count(*) FILTER (m.product_name = p.product_name) AS mentions,
    avg(sentiment_compound) FILTER (m.product_name = p.product_name) AS avg_compound,
    count(*) FILTER (m.product_name <> p.product_name) AS peer_mentions,
    avg(sentiment_compound) FILTER (m.product_name <> p.product_name) AS peer_avg_compound
FROM (SELECT product_name, product_category, unnest(list_distinct(aspects)) AS aspect FROM products) p
LEFT JOIN (
    SELECT product_name, products.product_category, aspect, sentiment_compound
    FROM aspect_mentions JOIN products USING (product_name)) m USING (product_category, aspect)
GROUP BY 1, 2, 3
