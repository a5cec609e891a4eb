-- Every sales-feed row with its folder, clean geography, periods, units and sales.
SELECT split_part(source_file, '/', 1) AS folder, source_file, received_at, month AS month_raw,
       hospital_name, packcode, value,
       substr(m, 1, 4) AS year, substr(m, 1, 6) AS month,
       CASE WHEN substr(m, 5, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12')
            THEN substr(m, 1, 4) || 'Q' || CAST((CAST(substr(m, 5, 2) AS INTEGER) + 2) // 3 AS VARCHAR)
            ELSE substr(m, 1, 4) END AS quarter,
       regexp_replace(province, '[省市]', '', 'g') AS province,
       CASE WHEN regexp_replace(city, '[省市]', '', 'g') = '辖区' THEN '京原'
            ELSE regexp_replace(city, '[省市]', '', 'g') END AS city,
       county AS district, trim(hospital_name) AS name, packcode AS raw_code,
       coalesce(volume, CASE WHEN price IS NULL OR price = 0 THEN NULL ELSE value / price END) AS units,
       value AS sales
FROM (SELECT *, regexp_replace(month, '\.0$', '') AS m FROM sales_feed) s
