-- include: feed_rows
-- include: crosswalk
SELECT r.province, r.city, r.district, r.name, count(*) AS n_rows,
       coalesce(sum(r.value), 0) AS value, min(r.month_raw) AS first_month, max(r.month_raw) AS last_month
FROM feed_rows r
WHERE r.hospital_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crosswalk c WHERE c.province = r.province AND c.city = r.city
                  AND c.district IS NOT DISTINCT FROM r.district AND c.name = r.name)
GROUP BY r.province, r.city, r.district, r.name
