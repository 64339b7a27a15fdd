-- The stored reviews after the later delivery has been merged in.
-- uses: score_reviews, clean_updates
SELECT 'stored' AS origin, * FROM score_reviews ANTI JOIN clean_updates USING (review_id)
UNION ALL BY NAME
SELECT if(review_id IN (SELECT review_id FROM score_reviews), 'replaced', 'inserted') AS origin, *
FROM clean_updates
