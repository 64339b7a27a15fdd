-- The 40 word pairs most typical of negative reviews that report no pain point.
-- uses: review_tokens, pain_reports
SELECT bigram, row_number() OVER (ORDER BY uncovered_reviews DESC, bigram)::INTEGER AS position,
    uncovered_reviews, all_reviews
FROM (
    SELECT bigram, count(DISTINCT id) AS all_reviews,
        count(DISTINCT id) FILTER (sentiment_label = 'Negative' AND id NOT IN (SELECT id FROM pain_reports))
            AS uncovered_reviews
    FROM (SELECT id, unnest(bigrams) AS bigram FROM review_tokens) JOIN review_facts USING (id)
    GROUP BY bigram)
WHERE uncovered_reviews > all_reviews / 2
QUALIFY position <= 40
