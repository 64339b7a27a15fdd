-- Each product's segments and net promoter score per month and to date.
-- uses: review_facts
SELECT * EXCLUDE (reviews), 100 * (promoters - detractors) / reviews AS net_promoter,
    100 * sum(promoters - detractors) OVER so_far / sum(reviews) OVER so_far AS net_promoter_to_date
FROM (
    SELECT product_name, review_month, count(*) AS reviews,
        count(*) FILTER (segment_name = 'Promoter') AS promoters,
        count(*) FILTER (segment_name = 'Passive') AS passives,
        count(*) FILTER (segment_name = 'Detractor') AS detractors
    FROM review_facts WHERE review_date IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY product_name ORDER BY review_month)
