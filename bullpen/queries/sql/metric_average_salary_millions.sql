-- needs: fct_player_salaries
SELECT season_date AS metric_time__year,
       CAST(sum(salary_millions) AS DOUBLE) / count(salary_millions) AS average_salary_millions
FROM fct_player_salaries
GROUP BY 1
