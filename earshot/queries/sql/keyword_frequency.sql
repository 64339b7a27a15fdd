-- The 80 most frequent words and the 40 most frequent word pairs.
-- uses: review_words
(SELECT keyword, sum(occurrences)::BIGINT AS frequency, round(sum(units) / count(*)) / 10000 AS avg_sentiment,
    NULL::VARCHAR AS product_name, 0 AS is_bigram
 FROM review_words GROUP BY keyword ORDER BY frequency DESC, keyword LIMIT 80)
UNION ALL
(SELECT keyword, count(*) AS frequency, 0, NULL, 1
 FROM (SELECT unnest(bigrams) AS keyword FROM review_tokens)
 GROUP BY keyword ORDER BY frequency DESC, keyword LIMIT 40)
