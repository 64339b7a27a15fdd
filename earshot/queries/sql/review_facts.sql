-- The scored reviews with what other statements derive from them. Units are ten-thousandths of a score.
-- uses: score_reviews
SELECT s.*,
    round(sentiment_compound * 10000)::BIGINT AS units,
    strftime(s.review_date, '%Y-%m') AS review_month,
    coalesce(['Winter', 'Spring', 'Summer', 'Fall'][month(s.review_date) % 12 // 3 + 1], 'Fall') AS season,
    CASE WHEN s.rating >= 4 AND sentiment_compound >= 0.05 THEN 'Promoter'
         WHEN s.rating <= 2 OR sentiment_compound <= -0.05 THEN 'Detractor' ELSE 'Passive' END AS segment_name,
    row_number() OVER (ORDER BY s.review_date DESC NULLS LAST, s.product_name, row_rank) AS list_place
FROM score_reviews s
