-- The export of a store whose campaign metrics have not been written yet.
-- uses: full_run
SELECT table_name, if(table_name = 'campaign_metrics', 'skipped', 'exported') AS status,
    CASE WHEN status = 'exported' THEN row_count END AS row_count
FROM full_run
WHERE table_name <> 'raw_reviews'
