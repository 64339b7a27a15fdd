-- Three example pages of the negative reviews that match 'price'.
-- uses: review_facts
SELECT requested_page::BIGINT AS requested_page, position, (position - 1) // 20 AS page, total_hits,
    id, review_date, product_name, rating, sentiment_compound,
    left(review_text, 140) || if(length(review_text) > 140, '...', '') AS preview
FROM (
    SELECT *, row_number() OVER (ORDER BY list_place) AS position, count(*) OVER () AS total_hits
    FROM review_facts
    WHERE sentiment_label = 'Negative' AND contains(lower(review_text || product_name || source), 'price'))
JOIN (VALUES (0), (7), (1000000000)) requests (requested_page)
    ON (position - 1) // 20 = least(requested_page, (total_hits - 1) // 20)
