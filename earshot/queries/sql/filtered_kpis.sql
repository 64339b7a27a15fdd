-- The figures for five example choices of filters.
-- uses: review_facts
SELECT selection, count(id) AS matched, (SELECT count(*) FROM review_facts) AS total_reviews,
    count(*) FILTER (r.sentiment_label = 'Positive') AS positive_count,
    count(*) FILTER (r.sentiment_label = 'Negative') AS negative_count,
    count(*) FILTER (r.sentiment_label = 'Neutral') AS neutral_count,
    coalesce(round(sum(units) / (10 * count(id))) / 1000, 0) AS avg_sentiment,
    round(1000 * positive_count / greatest(count(id), 1)) / 10 AS positive_pct,
    round(1000 * negative_count / greatest(count(id), 1)) / 10 AS negative_pct
FROM (VALUES
    ('all', NULL, NULL, NULL, NULL, NULL),
    ('product', 'Velmorra Tarn Ski Boots', NULL, NULL, NULL, NULL),
    ('fall_negative', NULL, 'Negative', 'Fall', NULL, NULL),
    ('five_filters', 'Velmorra Tarn Ski Boots', 'Positive', 'Winter', 'Web Shop', 5),
    ('fax', NULL, NULL, NULL, 'Fax', NULL)) f (selection, product_name, sentiment_label, season, source, rating)
LEFT JOIN review_facts r ON (
    r.product_name = f.product_name AND r.sentiment_label = f.sentiment_label AND r.season = f.season
    AND r.source = f.source AND r.rating = f.rating) IS NOT FALSE
GROUP BY selection
