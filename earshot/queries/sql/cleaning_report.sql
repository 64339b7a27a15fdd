-- What cleaning keeps, repairs and removes.
SELECT count(*) AS raw_count,
    count(*) FILTER (is_first AND has_text) AS cleaned_count,
    count(*) FILTER (customer_name IS NULL) AS null_names,
    raw_count - cleaned_count AS duplicates_removed,
    count(*) FILTER (NOT is_first) AS later_copies,
    count(*) FILTER (is_first AND NOT has_text) AS empty_first_copies,
    count(*) FILTER (is_first AND NOT has_text AND group_has_text) AS lost_reviews
FROM (
    SELECT customer_name, coalesce(review_text, '') <> '' AS has_text,
        id = min(id) OVER copies AS is_first, bool_or(has_text) OVER copies AS group_has_text
    FROM raw_reviews WINDOW copies AS (PARTITION BY review_id))
