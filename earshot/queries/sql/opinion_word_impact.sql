-- The uses and the summed valence of each opinion word.
-- uses: token_valences
SELECT token, count(*) AS occurrences, count(*) FILTER (valence > 0) AS positive_uses,
    count(*) FILTER (valence < 0) AS negative_uses, sum(valence) AS total_valence
FROM token_valences
GROUP BY token
