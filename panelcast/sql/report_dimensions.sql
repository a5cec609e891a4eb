-- include: dims
SELECT * FROM dims
