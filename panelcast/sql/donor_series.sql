-- include: series
SELECT * FROM series
