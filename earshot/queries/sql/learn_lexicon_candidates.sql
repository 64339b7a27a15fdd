-- Words outside the lexicon that are twice as common in high-rated reviews as in low-rated, or half.
-- uses: review_tokens
WITH counts AS (
    SELECT token,
        count(DISTINCT id) FILTER (rating IN (4, 5)) AS high_reviews,
        count(DISTINCT id) FILTER (rating IN (1, 2)) AS low_reviews
    FROM (SELECT id, unnest(tokens) AS token FROM review_tokens) JOIN clean_reviews USING (id)
    WHERE token NOT IN (SELECT token FROM lexicon)
    GROUP BY token),
odds AS (
    SELECT *,
        (high_reviews + 1) * (SELECT count(*) + 2 FROM clean_reviews WHERE rating IN (1, 2)) AS above,
        (low_reviews + 1) * (SELECT count(*) + 2 FROM clean_reviews WHERE rating IN (4, 5)) AS below
    FROM counts)
SELECT token, high_reviews, low_reviews, ln(above / below) AS polarity
FROM odds
WHERE high_reviews + low_reviews >= 10 AND (above >= 2 * below OR below >= 2 * above)
