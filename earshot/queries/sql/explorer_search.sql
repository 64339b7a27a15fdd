-- The first 100 hits of four example terms in the reviews seen as JSON.
-- uses: review_records
SELECT term, row_number() OVER (PARTITION BY term ORDER BY list_place)::INTEGER AS position,
    count(*) OVER (PARTITION BY term) AS total_hits,
    id, review_date, customer_name, product_name, sentiment_label
FROM review_records
JOIN (VALUES ('CLUB'), ('winter'), ('2025-02-1'), ('sentiment_')) terms (term)
    ON contains(lower(record), lower(term))
QUALIFY position <= 100
