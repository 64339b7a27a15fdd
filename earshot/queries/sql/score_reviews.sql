-- The cleaned reviews with their scores.
-- uses: clean_reviews, text_scores
SELECT r.* EXCLUDE (row_rank), s.* EXCLUDE (text), row_rank
FROM clean_reviews r JOIN text_scores s ON text = review_text
