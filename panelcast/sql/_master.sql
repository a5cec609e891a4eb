-- include: geo_universe
SELECT facility_code AS facility_id, min(province) AS province, min(city) AS city,
       min(district) AS district, min(drug_revenue) AS size, min(population) AS population
FROM geo_universe
GROUP BY facility_code
HAVING min(drug_revenue) IS NOT NULL AND min(population) IS NOT NULL
