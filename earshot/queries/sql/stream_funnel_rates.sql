-- The distinct views, clicks and purchases of each week, and the rates between them.
SELECT date_trunc('week', ts)::DATE AS week_start,
    count(*) FILTER (event_type = 'view') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'purchase') AS conversions,
    round(1000 * clicks / nullif(impressions, 0)) / 10 AS ctr,
    round(1000 * conversions / nullif(clicks, 0)) / 10 AS conversion_rate
FROM (SELECT DISTINCT * FROM events)
WHERE ts IS NOT NULL AND event_type IN ('view', 'click', 'purchase')
GROUP BY 1
