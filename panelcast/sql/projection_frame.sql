-- include: frame
SELECT * FROM frame
