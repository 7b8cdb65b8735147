-- The release with every valid change applied: the greatest version of each place wins.
WITH versions AS (
    SELECT fsq_place_id, date_refreshed, name, latitude, longitude, address, locality, region, postcode,
           country, date_closed, tel, website, email, fsq_category_ids, fsq_category_labels,
           'upsert' AS op_n, 0 AS src, NULL::TIMESTAMP AS landed_at, NULL::BIGINT AS change_seq
    FROM places
    UNION ALL
    SELECT fsq_place_id, date_refreshed, name, latitude, longitude, address, locality, region, postcode,
           country, date_closed, tel, website, email, fsq_category_ids, fsq_category_labels,
           lower(trim(op)) AS op_n, 1 AS src, landed_at, change_seq
    FROM place_updates
    WHERE lower(trim(op)) IN ('upsert', 'delete')
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY fsq_place_id
        ORDER BY CAST(date_refreshed AS DATE) DESC, src DESC, landed_at DESC NULLS LAST, change_seq DESC NULLS LAST
    ) AS rn
    FROM versions
)
SELECT fsq_place_id, date_refreshed, name, latitude, longitude, address, locality, region, postcode,
       country, date_closed, tel, website, email, fsq_category_ids, fsq_category_labels
FROM ranked WHERE rn = 1 AND op_n <> 'delete'
