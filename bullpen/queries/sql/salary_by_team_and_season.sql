-- needs: fct_player_salaries
SELECT team_name AS player_salary__team_name,
       season_date AS player_salary__season_date__year,
       CAST(coalesce(sum(salary), 0) AS BIGINT) AS total_salary,
       CAST(sum(salary) AS DOUBLE) / count(salary) AS average_salary,
       max(salary) AS max_salary,
       CAST(count(player_salary_id) AS BIGINT) AS contract_count
FROM fct_player_salaries
GROUP BY 1, 2
