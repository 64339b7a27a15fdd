-- The pain points that are reported at least twice.
-- uses: pain_reports
SELECT pain_point, first(r.product_name ORDER BY of_product DESC, r.product_name) AS product_name,
    count(*) AS frequency, round(sum(abs(units)) / count(*)) / 10000 AS severity_score,
    first(left(review_text, 250) ORDER BY r.product_name, row_rank) AS sample_verbatim, recommended_action
FROM (SELECT *, count(*) OVER (PARTITION BY pain_point, product_name) AS of_product FROM pain_reports) r
GROUP BY pain_point, recommended_action
HAVING count(*) >= 2
