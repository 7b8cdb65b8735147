-- Per exact country: place rows and shares with a well-formed e-mail, website and phone.
SELECT
    country,
    CAST(count(*) AS BIGINT) AS places,
    avg(CASE WHEN coalesce(regexp_matches(email, '^[^@ \t\r\n]+@[^@ \t\r\n]+\.[^@ \t\r\n]+$'), false) THEN 1.0 ELSE 0.0 END) AS email_share,
    avg(CASE WHEN coalesce(regexp_matches(website, '(?i)^https?://'), false) THEN 1.0 ELSE 0.0 END) AS website_share,
    avg(CASE WHEN coalesce(length(regexp_replace(tel, '[^0-9]', '', 'g')) >= 6, false) THEN 1.0 ELSE 0.0 END) AS phone_share
FROM places
WHERE country IS NOT NULL
GROUP BY country
