-- The universe with cleaned geography and trimmed names.
SELECT facility_code,
       regexp_replace(province, '[省市]', '', 'g') AS province,
       CASE WHEN regexp_replace(city, '[省市]', '', 'g') = '辖区' THEN '京原'
            ELSE regexp_replace(city, '[省市]', '', 'g') END AS city,
       district, trim(facility_name) AS facility_name, trim(alt_name) AS alt_name,
       population, drug_revenue
FROM outlet_universe
