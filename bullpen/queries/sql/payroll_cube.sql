-- needs: fct_player_salaries
SELECT league AS player_salary__league, division AS player_salary__division, team_name AS player_salary__team_name,
       season_date AS player_salary__season_date__year, grouping(league) = 1 AS all_leagues, grouping(division) = 1 AS all_divisions,
       grouping(team_name) = 1 AS all_teams, grouping(season_date) = 1 AS all_seasons,
       CAST(coalesce(sum(salary_millions), 0) AS DECIMAL(38, 6)) AS total_salary_millions,
       CAST(sum(salary_millions) AS DOUBLE) / count(salary_millions) AS average_salary_millions,
       count(player_salary_id) AS contract_count
FROM fct_player_salaries GROUP BY CUBE (league, division, team_name, season_date)
