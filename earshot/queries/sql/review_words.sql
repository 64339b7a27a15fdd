-- How often each scored review holds each of its words.
-- uses: review_tokens, review_facts
SELECT id, product_name, sentiment_compound, units, keyword, count(*) AS occurrences
FROM (SELECT id, unnest(tokens) AS keyword FROM review_tokens) JOIN review_facts USING (id)
GROUP BY ALL
