-- The pain points by frequency, with bars and card titles.
-- uses: pain_points
SELECT pain_point, row_number() OVER (ORDER BY frequency DESC, pain_point)::INTEGER AS position,
    product_name, frequency, severity_score, recommended_action,
    100 * frequency / max(frequency) OVER () AS bar_pct,
    CASE WHEN position <= 6 THEN upper(pain_point[1]) || pain_point[2:] END AS card_title
FROM pain_points
