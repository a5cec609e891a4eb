-- include: products
SELECT * FROM products
