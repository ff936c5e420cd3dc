SELECT *, count(*) AS copies
FROM associations
GROUP BY ALL
HAVING count(*) >= 2
