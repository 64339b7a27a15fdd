-- Reviews per month of ski boots and of everything else.
-- uses: clean_reviews
SELECT strftime(review_date, '%Y-%m') AS review_month,
    count(*) FILTER (contains(product_name, 'Ski Boots')) AS focal_reviews,
    count(*) - focal_reviews AS other_reviews, other_reviews / 5 AS other_avg
FROM clean_reviews
GROUP BY 1
