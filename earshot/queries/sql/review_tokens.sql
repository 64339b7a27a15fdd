-- The meaningful words and word pairs of each cleaned review.
-- uses: clean_reviews, text_words
SELECT id, tokens, bigrams FROM clean_reviews JOIN text_words ON text = review_text
