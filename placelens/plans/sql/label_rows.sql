-- One row per non-null label element with its 1-based position and top category.
WITH e AS (
    SELECT fsq_place_id, CAST(generate_subscripts(fsq_category_labels, 1) AS INTEGER) AS position,
           unnest(fsq_category_labels) AS label
    FROM places
    WHERE fsq_category_labels IS NOT NULL
)
SELECT fsq_place_id, position, label, split_part(label, ' > ', 1) AS top_category
FROM e WHERE label IS NOT NULL
