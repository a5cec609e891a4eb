-- include: master
SELECT * FROM master
