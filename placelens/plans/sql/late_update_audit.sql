-- Valid changes for which a greater version of the same place landed strictly earlier.
WITH u AS (
    SELECT DISTINCT change_seq, fsq_place_id, landed_at, date_refreshed
    FROM place_updates
    WHERE lower(trim(op)) IN ('upsert', 'delete')
)
SELECT u.change_seq, u.fsq_place_id, u.landed_at, u.date_refreshed
FROM u
WHERE EXISTS (
        SELECT 1 FROM places p
        WHERE p.fsq_place_id = u.fsq_place_id
          AND CAST(p.date_refreshed AS DATE) > CAST(u.date_refreshed AS DATE))
   OR EXISTS (
        SELECT 1 FROM u v
        WHERE v.fsq_place_id = u.fsq_place_id
          AND v.landed_at < u.landed_at
          AND (CAST(v.date_refreshed AS DATE) > CAST(u.date_refreshed AS DATE)
               OR (CAST(v.date_refreshed AS DATE) = CAST(u.date_refreshed AS DATE)
                   AND (v.landed_at > u.landed_at
                        OR (v.landed_at = u.landed_at AND v.change_seq > u.change_seq)))))
