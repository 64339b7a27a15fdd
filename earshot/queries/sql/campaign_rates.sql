-- Each campaign with its rounded rates, and its first and last day where those are real dates.
SELECT *,
    round(1000 * clicks::HUGEINT / nullif(impressions, 0)) / 10 AS ctr,
    round(1000 * conversions::HUGEINT / nullif(clicks, 0)) / 10 AS conversion_rate,
    CASE WHEN start_date SIMILAR TO '\d{4}-\d\d-\d\d' AND start_date >= '0001'
         THEN try_cast(start_date AS DATE) END AS first_day,
    CASE WHEN end_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(end_date AS DATE) END AS last_day
FROM campaigns
