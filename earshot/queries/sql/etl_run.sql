-- The campaign metrics of reviews that have not been scored.
-- uses: campaign_metrics
SELECT * REPLACE (0::DOUBLE AS avg_sentiment, 0::DOUBLE AS positive_pct, 0::DOUBLE AS negative_pct)
FROM campaign_metrics
