-- For each labelled place, whether its joined labels contain each synergy-map term.
WITH t AS (
    SELECT fsq_place_id, lower(array_to_string(fsq_category_labels, '|')) AS t
    FROM places WHERE fsq_category_labels IS NOT NULL
)
SELECT fsq_place_id,
       coalesce(contains(t, 'office'), false) AS m_office,
       coalesce(contains(t, 'coworking'), false) AS m_coworking,
       coalesce(contains(t, 'cafe'), false) AS m_cafe,
       coalesce(contains(t, 'dining and drinking'), false) AS m_dining_and_drinking,
       coalesce(contains(t, 'travel and transportation'), false) AS m_travel_and_transportation,
       coalesce(contains(t, 'education'), false) AS m_education,
       coalesce(contains(t, 'financial'), false) AS m_financial,
       coalesce(contains(t, 'health and medicine'), false) AS m_health_and_medicine,
       coalesce(contains(t, 'retail'), false) AS m_retail,
       coalesce(contains(t, 'arts and entertainment'), false) AS m_arts_and_entertainment,
       coalesce(contains(t, 'technology'), false) AS m_technology,
       coalesce(contains(t, 'pharmacy'), false) AS m_pharmacy
FROM t
