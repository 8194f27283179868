-- Total amount per category value as stored, null being one group.
SELECT category, sum(amount) AS total_sales
FROM purchases
GROUP BY category
