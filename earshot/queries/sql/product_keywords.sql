-- Each product's ten most frequent words.
-- uses: review_words
SELECT product_name, keyword,
    row_number() OVER (PARTITION BY product_name ORDER BY sum(occurrences) DESC, keyword)::INTEGER AS position,
    sum(occurrences)::BIGINT AS frequency, count(*) AS review_count, avg(sentiment_compound) AS avg_sentiment
FROM review_words
GROUP BY product_name, keyword
QUALIFY position <= 10
