-- The maintained panel equals the batch panel once every row is read.
-- include: panel
SELECT * FROM panel
