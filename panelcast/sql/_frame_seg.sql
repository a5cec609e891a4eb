-- include: frame
SELECT f.*, coalesce(s.segment, 1) AS segment
FROM frame f
LEFT JOIN (SELECT DISTINCT city, district, segment FROM city_strata) s
  ON s.city = f.city AND ((f.city = '海川' AND s.district = f.district)
                          OR (f.city <> '海川' AND s.district IS NULL))
