-- The five sentiment columns of each text.
-- uses: text_tokens
WITH sums AS (
    SELECT text_no,
        round(sum(valence), 9) AS s,
        round(sum(valence + 1) FILTER (valence > 0), 9) AS p,
        round(sum(1 - valence) FILTER (valence < 0), 9) AS n,
        count(*) FILTER (coalesce(valence, 0) = 0) AS z
    FROM text_tokens GROUP BY text_no),
marked AS (
    SELECT text, coalesce(s, 0) AS s, coalesce(p, 0) AS p, coalesce(n, 0) AS n, coalesce(z, 0) AS z,
        length(text) - length(replace(text, '?', '')) AS questions,
        0.292 * least(length(text) - length(replace(text, '!', '')), 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS e
    FROM texts LEFT JOIN sums USING (text_no)),
stressed AS (
    SELECT text, s + sign(s) * e AS total,
        round((p + if(p > n, e, 0)) * 1e9) AS positive,
        round((n + if(n > p, e, 0)) * 1e9) AS negative,
        z * 1e9 AS neutral,
        greatest(positive + negative + neutral, 1) AS weight
    FROM marked)
SELECT text,
    round(total / sqrt(total * total + 15), 4) + 0 AS sentiment_compound,
    round(1000 * positive / weight) / 1000 AS sentiment_pos,
    round(1000 * negative / weight) / 1000 AS sentiment_neg,
    round(1000 * neutral / weight) / 1000 AS sentiment_neu,
    CASE WHEN sentiment_compound >= 0.05 THEN 'Positive'
         WHEN sentiment_compound <= -0.05 THEN 'Negative' ELSE 'Neutral' END AS sentiment_label
FROM stressed
