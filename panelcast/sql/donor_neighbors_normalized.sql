-- include: neighbors_normalized
SELECT * FROM neighbors_normalized
