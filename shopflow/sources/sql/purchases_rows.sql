-- All purchases rows, unchanged.
SELECT * FROM purchases
