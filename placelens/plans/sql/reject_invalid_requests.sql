-- Logged requests that get an error instead of an answer, with the reason.
WITH r AS (
    SELECT request_id, endpoint,
           CASE
               WHEN endpoint IN ('recommend', 'ml-recommend')
                    AND coalesce(trim(category) NOT IN ('Office', 'Coworking', 'Cafe', 'Dining and Drinking',
                        'Travel and Transportation', 'Education', 'Financial', 'Health and Medicine', 'Retail',
                        'Arts and Entertainment', 'Technology'), true)
                   THEN 'unknown_category'
               WHEN endpoint = 'locations' AND coalesce(trim(category) <> ''
                    AND NOT regexp_full_match(trim(category), '[\pL\p{Nd}_\s&,\-]+'), false)
                   THEN 'invalid_category'
               WHEN endpoint = 'locations' AND regexp_full_match(trim(row_limit), '[+-]?[0-9]+')
                    AND TRY_CAST(trim(row_limit) AS BIGINT) < 0
                   THEN 'negative_limit'
           END AS reason
    FROM site_requests
)
SELECT request_id, endpoint, reason FROM r WHERE reason IS NOT NULL
