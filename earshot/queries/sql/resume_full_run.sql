-- The tables of a full run whose first attempt stopped in the voice stage.
-- uses: full_run
SELECT table_name,
    CASE table_name WHEN 'raw_reviews' THEN 'load' WHEN 'campaigns' THEN 'load'
        WHEN 'cleaned_reviews' THEN 'score' WHEN 'campaign_metrics' THEN 'analytics' ELSE 'voice' END AS stage,
    if(stage IN ('load', 'score'), 1, 2) AS attempt, row_count, control_total
FROM full_run
