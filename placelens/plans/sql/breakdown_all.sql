-- Twelve largest top categories by label count over all located, labelled places.
WITH rows AS (
    SELECT unnest(fsq_category_labels) AS label
    FROM places
    WHERE latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
      AND fsq_category_labels IS NOT NULL
), g AS (
    SELECT split_part(label, ' > ', 1) AS category, count(*) AS label_count
    FROM rows WHERE label IS NOT NULL GROUP BY 1
)
SELECT category, label_count,
       CAST(row_number() OVER (ORDER BY label_count DESC, category) AS INTEGER) AS rank
FROM g ORDER BY label_count DESC, category LIMIT 12
