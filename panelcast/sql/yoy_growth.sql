-- include: growth
SELECT * FROM growth
