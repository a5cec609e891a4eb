-- include: city_feed
SELECT * FROM city_feed
