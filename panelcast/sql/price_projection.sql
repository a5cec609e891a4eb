-- include: priced
SELECT * FROM priced
