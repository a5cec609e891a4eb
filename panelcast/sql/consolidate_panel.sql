-- include: panel
SELECT * FROM panel
