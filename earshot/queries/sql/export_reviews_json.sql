-- The scored reviews with their season.
-- uses: review_facts
SELECT * EXCLUDE (units, review_month, segment_name, list_place) FROM review_facts
