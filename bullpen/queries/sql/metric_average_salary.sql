-- needs: fct_player_salaries
SELECT season_date AS metric_time__year,
       CAST(sum(salary) AS DOUBLE) / count(salary) AS average_salary
FROM fct_player_salaries
GROUP BY 1
