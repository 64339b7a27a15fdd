-- Every text that some statement needs a score for.
-- uses: review_sentences, ingest_review_feed
SELECT row_number() OVER (ORDER BY text) AS text_no, text
FROM (
    SELECT review_text AS text FROM raw_reviews
    UNION SELECT review_text FROM review_updates
    UNION SELECT review_text FROM ingest_review_feed
    UNION SELECT sentence FROM review_sentences)
WHERE text IS NOT NULL
