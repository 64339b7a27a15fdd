-- Each opinion word of each cleaned review.
-- uses: clean_reviews, text_tokens
SELECT id, position::INTEGER AS position, token, valence
FROM clean_reviews JOIN texts ON text = review_text JOIN text_tokens USING (text_no)
WHERE valence IS NOT NULL
