-- The named customers whose dated reviews end in a run of detractor reviews.
-- uses: pain_reports
WITH history AS (
    SELECT *, row_number() OVER backwards AS age, bool_and(segment_name = 'Detractor') OVER backwards AS in_streak
    FROM review_facts
    WHERE review_date IS NOT NULL AND customer_name NOT IN ('Anonymous', '')
    WINDOW backwards AS (PARTITION BY customer_name ORDER BY review_date DESC, id DESC)),
complaints AS (
    SELECT customer_name, pain_point, recommended_action
    FROM pain_reports WHERE id IN (SELECT id FROM history WHERE in_streak)
    GROUP BY customer_name, pain_point, recommended_action
    QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY count(*) DESC, pain_point) = 1)
SELECT customer_name, arg_min(id, age) AS id, arg_min(product_name, age) AS product_name,
    max(review_date) AS review_date, count(*) AS review_count, bool_or(segment_name = 'Promoter') AS was_promoter,
    count(*) FILTER (in_streak) AS detractor_streak, pain_point AS top_pain_point, recommended_action
FROM history LEFT JOIN complaints USING (customer_name)
GROUP BY customer_name, pain_point, recommended_action
HAVING bool_or(in_streak)
