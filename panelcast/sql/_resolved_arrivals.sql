-- include: resolved_sales
-- include: city_feed
SELECT strftime(received_at, '%Y%m') AS arrival_month, month, facility_id, pack_id, units, sales
FROM resolved_sales
WHERE year IN ('2018', '2019', '2020') AND quarter <> '2020Q4'
  AND (folder = 'hospital' OR folder = 'molecule' AND molecule IN ('VARIGREL', 'TORAGRELOR'))
UNION ALL
SELECT '000000', month, facility_id, pack_id, units, sales FROM city_feed
