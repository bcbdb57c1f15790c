-- needs: fct_player_salaries
SELECT season_date AS metric_time__year,
       max(salary) AS max_salary
FROM fct_player_salaries
GROUP BY 1
