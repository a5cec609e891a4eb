-- include: city_delivery
SELECT * FROM city_delivery
