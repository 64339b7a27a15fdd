-- The product aspects with at least two mentions.
-- uses: aspect_mentions
SELECT product_name, aspect,
    count(*) FILTER (sentiment_label = 'Positive') AS positive_mentions,
    count(*) FILTER (sentiment_label = 'Negative') AS negative_mentions,
    count(*) FILTER (sentiment_label = 'Neutral') AS neutral_mentions,
    round(sum(units) / count(*)) / 10000 AS avg_compound,
    arg_min(left(review_text, 200), row_rank) FILTER (sentiment_label = 'Positive') AS sample_positive,
    arg_min(left(review_text, 200), row_rank) FILTER (sentiment_label = 'Negative') AS sample_negative
FROM aspect_mentions
GROUP BY product_name, aspect
HAVING count(*) >= 2
