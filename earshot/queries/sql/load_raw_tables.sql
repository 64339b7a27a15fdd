-- What arrived.
SELECT count(*) AS total_reviews, count(DISTINCT review_id) AS unique_reviews,
    total_reviews - unique_reviews AS duplicates, (SELECT count(*) FROM campaigns) AS total_campaigns
FROM raw_reviews
