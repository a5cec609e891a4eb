-- include: feed_rows
-- include: crosswalk
-- include: products
SELECT source_file, received_at, month, hospital_name, packcode, value, reason FROM (
  SELECT r.source_file, r.received_at, r.month_raw AS month, r.hospital_name, r.packcode, r.value,
         CASE WHEN c.facility_id IS NULL THEN 'no_facility'
              WHEN r.raw_code IS NULL THEN 'no_pack'
              WHEN NOT (r.year IN ('2018', '2019', '2020') AND r.quarter <> '2020Q4') THEN 'out_of_period'
              WHEN NOT coalesce(r.units > 0 AND r.sales > 0, false) THEN 'not_positive'
              WHEN r.folder = 'molecule' AND NOT coalesce(p.molecule IN ('VARIGREL', 'TORAGRELOR'), false)
                   THEN 'other_molecule' END AS reason
  FROM (SELECT *, CASE WHEN pp LIKE '31207%' THEN '52814' || right(pp, 2)
                       WHEN pp LIKE '08350%' THEN '61093' || right(pp, 2) ELSE pp END AS pack_id
        FROM (SELECT *, CASE WHEN length(raw_code) < 7 THEN lpad(raw_code, 7, '0') ELSE raw_code END AS pp
              FROM feed_rows WHERE folder IN ('hospital', 'molecule')) x) r
  LEFT JOIN crosswalk c ON c.province = r.province AND c.city = r.city
                       AND c.district IS NOT DISTINCT FROM r.district AND c.name = r.name
  LEFT JOIN products p ON p.pack_id = r.pack_id) q
WHERE reason IS NOT NULL
