-- Logged site requests per hour of requested_at and endpoint.
SELECT date_trunc('hour', requested_at) AS hour, endpoint, CAST(count(*) AS BIGINT) AS requests
FROM site_requests
GROUP BY 1, 2
