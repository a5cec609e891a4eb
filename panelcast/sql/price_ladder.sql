-- include: ladder
SELECT * FROM ladder
