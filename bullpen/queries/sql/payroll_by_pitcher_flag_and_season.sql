-- needs: fct_player_salaries
SELECT is_pitcher AS player_salary__is_pitcher,
       season_date AS player_salary__season_date__year,
       CAST(coalesce(sum(salary_millions), 0) AS DECIMAL(38,6)) AS total_salary_millions,
       CAST(sum(salary_millions) AS DOUBLE) / count(salary_millions) AS average_salary_millions,
       CAST(count(player_salary_id) AS BIGINT) AS contract_count
FROM fct_player_salaries
GROUP BY 1, 2
