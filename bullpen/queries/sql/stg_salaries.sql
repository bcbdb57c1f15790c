-- needs:
SELECT trim(player_id) AS player_id, year, salary, trim(team_id) AS team_id,
       CAST(CAST(salary AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS salary_millions,
       coalesce(year >= 2020, false) AS is_post_covid
FROM raw_salaries
