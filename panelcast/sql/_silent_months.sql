-- include: panel
-- include: calendar
SELECT f.facility_id, f.province, f.city, c.month, c.n
FROM (SELECT p.facility_id, min(p.province) AS province, min(p.city) AS city, min(c.n) AS first
      FROM panel p JOIN calendar c ON c.month = p.month GROUP BY p.facility_id) f
JOIN calendar c ON c.n > f.first
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.facility_id = f.facility_id AND p.month = c.month)
