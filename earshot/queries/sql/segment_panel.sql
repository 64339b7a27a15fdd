-- The segment cards in display order, with their places in the stacked bar.
-- uses: customer_segments
SELECT segment_name, (row_number() OVER in_order)::INT AS position, segment_name || 's' AS card_title,
    * EXCLUDE (segment_name), round(round(100 * avg_rating) / 10) / 10 AS card_rating,
    (sum(round(10 * pct_of_total)) OVER in_order - round(10 * pct_of_total)) / 10 AS bar_start,
    sum(round(10 * pct_of_total)) OVER in_order / 10 AS bar_end
FROM customer_segments
WINDOW in_order AS (ORDER BY list_position(['Promoter', 'Passive', 'Detractor'], segment_name))
