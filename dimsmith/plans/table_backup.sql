-- A copy holds the rows of its source.
SELECT * FROM customers
