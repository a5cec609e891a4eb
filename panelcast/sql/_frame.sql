-- include: imputed_panel
-- include: master
SELECT coalesce(p.facility_id, m.facility_id) AS facility_id,
       coalesce(p.province, m.province) AS province, coalesce(p.city, m.city) AS city,
       coalesce(p.district, m.district) AS district, m.size, p.facility_id IS NOT NULL AS is_sampled
FROM (SELECT facility_id, min(province) AS province, min(city) AS city, min(district) AS district
      FROM imputed_panel GROUP BY facility_id) p
FULL JOIN master m ON m.facility_id = p.facility_id
