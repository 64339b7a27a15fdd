-- Stars against scores, for the reviews whose customer gave a valid rating.
-- uses: score_reviews
SELECT s.source, coalesce(raw.is_verified_purchase, 0) AS is_verified_purchase, count(*) AS review_count,
    count(*) FILTER (raw.rating >= 4 AND sentiment_label = 'Negative') AS high_but_negative,
    count(*) FILTER (raw.rating <= 2 AND sentiment_label = 'Positive') AS low_but_positive,
    CASE WHEN count(DISTINCT raw.rating) > 1 AND count(DISTINCT sentiment_compound) > 1
         THEN corr(raw.rating, sentiment_compound) END AS correlation
FROM score_reviews s JOIN raw_reviews raw USING (id)
WHERE raw.rating BETWEEN 1 AND 5
GROUP BY 1, 2
