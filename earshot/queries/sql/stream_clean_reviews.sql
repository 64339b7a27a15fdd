-- The scored reviews without their rank.
-- uses: score_reviews
SELECT * EXCLUDE (row_rank) FROM score_reviews
