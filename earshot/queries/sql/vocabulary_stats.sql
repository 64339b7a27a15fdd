-- The numbers of different words and word pairs, and of their occurrences.
-- uses: review_tokens
SELECT count(DISTINCT word) AS distinct_unigrams, count(DISTINCT pair) AS distinct_bigrams,
    count(word) AS total_unigrams, count(pair) AS total_bigrams
FROM (SELECT unnest(tokens) AS word, unnest(bigrams) AS pair FROM review_tokens)
