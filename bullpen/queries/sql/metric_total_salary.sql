-- needs: fct_player_salaries
SELECT season_date AS metric_time__year,
       CAST(coalesce(sum(salary), 0) AS BIGINT) AS total_salary
FROM fct_player_salaries
GROUP BY 1
