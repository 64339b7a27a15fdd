-- The five sections of the voice export.
-- uses: voice_tables_run
SELECT upper(table_name) AS section,
    list_position(['pain_points', 'aspect_sentiment', 'review_themes', 'customer_segments', 'keyword_frequency'],
        table_name) AS position,
    row_count, control_total
FROM voice_tables_run
