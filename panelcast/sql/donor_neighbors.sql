-- include: neighbors
SELECT * FROM neighbors
