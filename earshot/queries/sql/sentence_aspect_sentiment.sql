-- The product aspects that at least two sentences mention.
-- uses: review_sentences, text_scores
SELECT product_name, aspect,
    count(*) FILTER (sentiment_label = 'Positive') AS positive_sentences,
    count(*) FILTER (sentiment_label = 'Negative') AS negative_sentences,
    count(*) FILTER (sentiment_label = 'Neutral') AS neutral_sentences,
    count(DISTINCT id) AS review_count, avg(sentiment_compound) AS avg_compound
FROM review_sentences
JOIN (
    SELECT DISTINCT sentence, aspect
    FROM review_sentences JOIN aspect_keywords ON contains(lower(sentence), keyword)) USING (sentence)
JOIN text_scores ON text = sentence
GROUP BY product_name, aspect
HAVING count(*) >= 2
