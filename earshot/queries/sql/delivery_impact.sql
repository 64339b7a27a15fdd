-- The later delivery's reviews by their label and that of the review they replace.
-- uses: score_reviews, clean_updates
SELECT stored.sentiment_label AS old_label, s.sentiment_label AS new_label, count(*) AS review_count,
    count(*) FILTER (u.review_text = stored.review_text) AS unchanged_texts,
    avg(s.sentiment_compound - stored.sentiment_compound) AS avg_shift
FROM clean_updates u
JOIN text_scores s ON text = u.review_text
LEFT JOIN score_reviews stored ON stored.review_id = u.review_id
GROUP BY 1, 2
