-- needs:
SELECT CAST(d AS DATE) AS date_day
FROM (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2029-12-31', INTERVAL 1 DAY)) AS d) s
WHERE CAST(d AS DATE) >= DATE '2014-01-01' AND CAST(d AS DATE) < DATE '2025-01-01'
