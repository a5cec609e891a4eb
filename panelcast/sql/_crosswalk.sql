-- include: geo_universe
SELECT province, city, district, name, min(facility_code) AS facility_id
FROM (SELECT province, city, district, facility_code, facility_name AS name FROM geo_universe
      UNION ALL
      SELECT province, city, district, facility_code, alt_name AS name FROM geo_universe) n
WHERE name IS NOT NULL
GROUP BY province, city, district, name
