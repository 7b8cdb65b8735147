-- Place list positions whose category id or label disagrees with the taxonomy.
WITH lists AS (
    SELECT fsq_place_id, fsq_category_ids AS ids, fsq_category_labels AS labs
    FROM places
    WHERE fsq_category_ids IS NOT NULL AND fsq_category_labels IS NOT NULL
), positions AS (
    SELECT fsq_place_id, ids, labs, unnest(range(1, greatest(len(ids), len(labs)) + 1)) AS position
    FROM lists
), judged AS (
    SELECT
        p.fsq_place_id,
        CAST(p.position AS INTEGER) AS position,
        p.ids[p.position] AS category_id,
        p.labs[p.position] AS label,
        CASE
            WHEN p.position > len(p.ids) OR p.position > len(p.labs) THEN 'length_mismatch'
            WHEN p.ids[p.position] IS NULL OR c.category_id IS NULL THEN 'unknown_id'
            WHEN p.labs[p.position] IS NULL OR p.labs[p.position] <> c.label THEN 'label_mismatch'
        END AS problem
    FROM positions p
    LEFT JOIN categories c ON c.category_id = p.ids[p.position]
)
SELECT fsq_place_id, position, category_id, label, problem
FROM judged
WHERE problem IS NOT NULL
