-- One row per review: its first copy, unless that is empty, with defaults and a recency rank.
SELECT *, row_number() OVER (
    PARTITION BY product_name ORDER BY review_date DESC NULLS LAST, review_id NULLS FIRST) AS row_rank
FROM (
    SELECT id, review_id,
        coalesce(customer_name, 'Anonymous') AS customer_name,
        coalesce(product_name, 'Unknown Product') AS product_name,
        coalesce(product_category, 'Uncategorized') AS product_category,
        review_text,
        coalesce(rating, 3) AS rating,
        CASE WHEN review_date IS NULL THEN DATE '2026-01-31'
             WHEN review_date SIMILAR TO '\d{4}-\d\d-\d\d' AND review_date >= '0001'
             THEN try_cast(review_date AS DATE) END AS review_date,
        coalesce(source, 'Unknown') AS source,
        campaign_id
    FROM raw_reviews
    WHERE id IN (SELECT min(id) FROM raw_reviews GROUP BY review_id) AND review_text <> '')
