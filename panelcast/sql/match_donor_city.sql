-- include: matches
SELECT * FROM matches
