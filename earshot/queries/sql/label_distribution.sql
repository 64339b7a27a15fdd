-- The count and share of each label.
-- uses: score_reviews
SELECT sentiment_label, count(id) AS review_count,
    round(1000 * count(id) / (SELECT greatest(count(*), 1) FROM score_reviews)) / 10 AS pct
FROM (VALUES ('Positive'), ('Negative'), ('Neutral')) labels (sentiment_label)
LEFT JOIN score_reviews USING (sentiment_label)
GROUP BY sentiment_label
