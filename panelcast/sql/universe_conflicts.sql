-- include: geo_universe
SELECT facility_code, attribute, n_values FROM (
  SELECT facility_code, count(*) AS n,
         count(DISTINCT province) AS province, count(DISTINCT city) AS city,
         count(DISTINCT district) AS district, count(DISTINCT facility_name) AS facility_name,
         count(DISTINCT population) AS population, count(DISTINCT drug_revenue) AS drug_revenue
  FROM geo_universe GROUP BY facility_code) p
UNPIVOT (n_values FOR attribute IN (province, city, district, facility_name, population, drug_revenue))
WHERE n >= 2 AND n_values >= 2
