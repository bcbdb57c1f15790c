-- needs: fct_player_salaries
SELECT season_date AS metric_time__year,
       CAST(coalesce(sum(salary_millions), 0) AS DECIMAL(38,6)) AS total_salary_millions
FROM fct_player_salaries
GROUP BY 1
