-- Top-twelve category breakdown of every upper-cased country.
WITH rows AS (
    SELECT upper(country) AS country_uc, unnest(fsq_category_labels) AS label
    FROM places
    WHERE country IS NOT NULL
      AND latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
      AND fsq_category_labels IS NOT NULL
), g AS (
    SELECT country_uc, split_part(label, ' > ', 1) AS category, count(*) AS label_count
    FROM rows WHERE label IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country_uc ORDER BY label_count DESC, category) AS INTEGER) AS rank
    FROM g
)
SELECT country_uc, category, label_count, rank FROM r WHERE rank <= 12
