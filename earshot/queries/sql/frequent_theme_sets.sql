-- Sets of keywords, grown one keyword at a time for as long as enough reviews mention them in full.
-- uses: theme_mentions
WITH RECURSIVE grown AS (
    SELECT id, sentiment_compound, [theme] AS themes FROM theme_mentions
    UNION ALL
    SELECT g.id, g.sentiment_compound, list_append(g.themes, m.theme)
    FROM grown g JOIN theme_mentions m ON m.id = g.id AND m.theme > g.themes[-1]
    QUALIFY count(*) OVER (PARTITION BY g.themes, m.theme)
        >= (SELECT greatest(5, count(*) / 200) FROM review_facts))
SELECT themes, count(*) AS review_count, avg(sentiment_compound) AS avg_sentiment
FROM grown WHERE len(themes) > 1 GROUP BY themes
