-- Change rows whose trimmed, lower-cased operation is neither upsert nor delete.
SELECT change_seq, fsq_place_id, landed_at, op
FROM place_updates
WHERE lower(trim(op)) NOT IN ('upsert', 'delete') OR op IS NULL
