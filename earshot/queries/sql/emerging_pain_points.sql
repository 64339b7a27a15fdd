-- Pain points whose monthly rate for a product is twice that of the three months before.
-- uses: pain_reports
SELECT * FROM (
    SELECT product_name, pain_point, review_month, reports,
        (SELECT count(*) FROM review_facts r
         WHERE r.product_name = m.product_name AND r.review_month = m.review_month) AS reviews,
        (SELECT count(*) FROM pain_reports r
         WHERE r.product_name = m.product_name AND r.pain_point = m.pain_point
            AND date_diff('month', r.review_date, m.some_day) BETWEEN 1 AND 3) AS baseline_reports,
        (SELECT count(*) FROM review_facts r
         WHERE r.product_name = m.product_name
            AND date_diff('month', r.review_date, m.some_day) BETWEEN 1 AND 3) AS baseline_reviews
    FROM (
        SELECT product_name, pain_point, review_month, count(*) AS reports, min(review_date) AS some_day
        FROM pain_reports WHERE review_date IS NOT NULL GROUP BY ALL) m)
WHERE reports >= 3 AND baseline_reviews >= 1 AND reports * baseline_reviews >= 2 * baseline_reports * reviews
