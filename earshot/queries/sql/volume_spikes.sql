-- Months with at least ten reviews of a product and 2.5 times as many as the month before.
-- uses: clean_reviews
WITH monthly AS (
    SELECT product_name, date_trunc('month', review_date) AS first_day, count(*) AS reviews
    FROM clean_reviews WHERE review_date IS NOT NULL GROUP BY ALL)
SELECT m.product_name, strftime(m.first_day, '%Y-%m') AS review_month, m.reviews AS review_count,
    coalesce(p.reviews, 0) AS previous_count, 100 * (m.reviews - p.reviews) / p.reviews AS change_pct
FROM monthly m
LEFT JOIN monthly p ON p.product_name = m.product_name AND p.first_day = m.first_day - INTERVAL 1 MONTH
WHERE m.reviews >= 10 AND m.reviews >= 2.5 * coalesce(p.reviews, 0)
