-- One row per negative review and pain point that it reports.
-- uses: review_facts, pain_rules
SELECT r.*, pain_point, recommended_action
FROM review_facts r JOIN pain_rules ON regexp_matches(lower(review_text), pattern)
WHERE sentiment_compound <= -0.05
