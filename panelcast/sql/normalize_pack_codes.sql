SELECT raw_code,
       CASE WHEN pp LIKE '31207%' THEN '52814' || right(pp, 2)
            WHEN pp LIKE '08350%' THEN '61093' || right(pp, 2) ELSE pp END AS pack_id
FROM (SELECT raw_code, CASE WHEN length(raw_code) < 7 THEN lpad(raw_code, 7, '0') ELSE raw_code END AS pp
      FROM (SELECT packcode AS raw_code FROM sales_feed UNION SELECT pfc FROM city_feed
            UNION SELECT pfc FROM coded_feed) u
      WHERE raw_code IS NOT NULL) x
