-- Each review's segment, themes, aspects and pain points.
-- uses: theme_mentions, aspect_mentions, pain_reports
SELECT id, product_name, segment_name,
    coalesce((SELECT list(theme ORDER BY theme) FROM theme_mentions m WHERE m.id = r.id), []) AS themes,
    coalesce((SELECT list(aspect ORDER BY aspect) FROM aspect_mentions m WHERE m.id = r.id), []) AS aspects,
    coalesce((SELECT list(pain_point ORDER BY pain_point) FROM pain_reports m WHERE m.id = r.id), [])
        AS pain_points
FROM review_facts r
