-- The first three pages of the negative reviews that match 'price'.
-- uses: review_facts
SELECT ((row_number() OVER (ORDER BY list_place) - 1) // 20)::INT AS page,
    id, review_date, product_name, rating, sentiment_compound,
    left(review_text, 140) || if(length(review_text) > 140, '...', '') AS preview
FROM review_facts
WHERE sentiment_label = 'Negative' AND contains(lower(review_text || product_name || source), 'price')
QUALIFY page < 3
