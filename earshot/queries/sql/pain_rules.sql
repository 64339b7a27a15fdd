-- Each pain point with its pattern, widened to Unicode white space, and its action.
SELECT pain_point, replace(pattern, '\s', '[\t-\r\x85\p{Z}]') AS pattern,
    coalesce(recommended_action, 'Review and address in next campaign cycle') AS recommended_action
FROM pain_patterns LEFT JOIN pain_actions USING (pain_point)
