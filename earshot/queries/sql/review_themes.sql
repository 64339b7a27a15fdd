-- The keywords with at least three mentions.
-- uses: theme_mentions
SELECT theme, theme_category, count(*) AS mention_count, round(sum(units) / count(*)) / 10000 AS avg_sentiment,
    first(product_name ORDER BY of_product DESC, product_name) AS product_name
FROM (SELECT *, count(*) OVER (PARTITION BY theme, product_name) AS of_product FROM theme_mentions)
GROUP BY theme, theme_category
HAVING count(*) >= 3
