-- The moves between the consecutive reviews of named customers.
-- uses: review_facts
SELECT from_segment, to_segment, count(*) AS moves, count(DISTINCT customer_name) AS customers,
    avg(days_between) AS avg_days, 100 * count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share_pct
FROM (
    SELECT customer_name, lag(segment_name) OVER history AS from_segment, segment_name AS to_segment,
        review_date - lag(review_date) OVER history AS days_between
    FROM review_facts
    WHERE review_date IS NOT NULL AND customer_name NOT IN ('Anonymous', '')
    WINDOW history AS (PARTITION BY customer_name ORDER BY review_date, id))
WHERE from_segment IS NOT NULL
GROUP BY from_segment, to_segment
