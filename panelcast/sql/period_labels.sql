SELECT raw_period, substr(m, 1, 4) AS year, substr(m, 1, 6) AS month,
       CASE WHEN substr(m, 5, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12')
            THEN substr(m, 1, 4) || 'Q' || CAST((CAST(substr(m, 5, 2) AS INTEGER) + 2) // 3 AS VARCHAR)
            ELSE substr(m, 1, 4) END AS quarter
FROM (SELECT raw_period, regexp_replace(raw_period, '\.0$', '') AS m
      FROM (SELECT month AS raw_period FROM sales_feed UNION SELECT sale_date FROM city_feed
            UNION SELECT sale_month FROM coded_feed) u
      WHERE raw_period IS NOT NULL) x
