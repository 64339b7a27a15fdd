-- Each product's three most reported pain points.
-- uses: pain_reports
SELECT product_name, pain_point,
    row_number() OVER (PARTITION BY product_name ORDER BY count(*) DESC, pain_point)::INTEGER AS position,
    count(*) AS frequency, avg(abs(sentiment_compound)) AS severity_score,
    100 * count(*) / any_value(of_product) AS share_pct, recommended_action
FROM pain_reports
JOIN (SELECT product_name, count(*) AS of_product FROM review_facts GROUP BY ALL) USING (product_name)
GROUP BY product_name, pain_point, recommended_action
HAVING count(*) >= 2
QUALIFY position <= 3
