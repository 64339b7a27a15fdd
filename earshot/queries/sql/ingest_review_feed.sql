-- Each distinct message with its status and, if that is 'ok', its review fields.
WITH parsed AS (
    SELECT DISTINCT message_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM review_feed),
judged AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN len(list_filter(
                json_type(body, ['$.review_id', '$.customer_name', '$.product_name', '$.product_category',
                                 '$.review_text', '$.review_date', '$.source', '$.campaign_id']),
                lambda kind: kind NOT IN ('NULL', 'VARCHAR'))) > 0
            OR len(list_filter(json_type(body, ['$.rating', '$.is_verified_purchase']),
                lambda kind: kind NOT IN ('NULL', 'BIGINT', 'UBIGINT'))) > 0
            OR len(list_filter(json_extract_string(body, ['$.rating', '$.is_verified_purchase']),
                lambda digits: digits IS NOT NULL AND try_cast(digits AS INTEGER) IS NULL)) > 0 THEN 'bad_type'
        ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN body END AS fields
    FROM parsed)
SELECT message_id, received_at, status,
    fields ->> 'review_id' AS review_id,
    fields ->> 'customer_name' AS customer_name,
    fields ->> 'product_name' AS product_name,
    fields ->> 'product_category' AS product_category,
    fields ->> 'review_text' AS review_text,
    (fields ->> 'rating')::INTEGER AS rating,
    fields ->> 'review_date' AS review_date,
    fields ->> 'source' AS source,
    fields ->> 'campaign_id' AS campaign_id,
    (fields ->> 'is_verified_purchase')::INTEGER AS is_verified_purchase
FROM judged
