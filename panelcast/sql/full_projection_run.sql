-- include: national_delivery
SELECT * FROM national_delivery
