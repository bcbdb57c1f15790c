-- needs: fct_player_salaries
SELECT season_date AS metric_time__year,
       CAST(count(player_salary_id) AS BIGINT) AS contract_count
FROM fct_player_salaries
GROUP BY 1
