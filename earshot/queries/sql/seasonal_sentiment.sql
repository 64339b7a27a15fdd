-- The mean score and band of each season.
-- uses: review_facts
SELECT season, position, count(id) AS review_count,
    coalesce(round(sum(units) / (10 * count(id))) / 1000, 0) AS avg_sentiment,
    CASE WHEN avg(units) > 3000 THEN 'good' WHEN avg(units) > 0 THEN 'neutral' ELSE 'bad' END AS band
FROM (VALUES ('Winter', 1), ('Spring', 2), ('Summer', 3), ('Fall', 4)) seasons (season, position)
LEFT JOIN review_facts USING (season)
GROUP BY season, position
