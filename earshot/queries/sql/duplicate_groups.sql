-- Everything that each row reaches through shared review ids and shared contents.
WITH RECURSIVE links AS (
    SELECT a.id AS here, b.id AS there
    FROM raw_reviews a JOIN raw_reviews b USING (review_id) WHERE review_id <> ''
    UNION
    SELECT a.id, b.id
    FROM raw_reviews a JOIN raw_reviews b USING (customer_name, product_name, review_text)
    WHERE customer_name <> '' AND product_name <> '' AND review_text <> ''),
reach AS (
    SELECT id, id AS reached FROM raw_reviews
    UNION
    SELECT id, there FROM reach JOIN links ON here = reached)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY id
