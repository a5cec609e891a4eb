-- include: long_gap
SELECT * FROM long_gap
