-- include: city_universe
SELECT * FROM city_universe
