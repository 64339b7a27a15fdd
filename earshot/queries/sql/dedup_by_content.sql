-- The newest of the rows with the same customer, product and text.
SELECT id, review_id, customer_name, product_name, review_date, count(*) OVER alike AS copies
FROM raw_reviews
WINDOW alike AS (PARTITION BY customer_name, product_name, review_text)
QUALIFY row_number() OVER (alike ORDER BY review_date DESC NULLS LAST, id) = 1
