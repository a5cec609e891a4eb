SELECT DISTINCT city, tier FROM city_strata WHERE tier IS NOT NULL
UNION ALL
SELECT DISTINCT city, 5 FROM city_strata
WHERE city NOT IN (SELECT city FROM city_strata WHERE tier IS NOT NULL)
