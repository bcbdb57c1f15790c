-- needs: stg_salaries, stg_players, stg_teams, fct_player_salaries, dim_roster
SELECT r.age AS player__age, f.season_date AS metric_time__year,
       CAST(coalesce(sum(f.salary), 0) AS BIGINT) AS total_salary, count(f.player_salary_id) AS contract_count
FROM fct_player_salaries AS f LEFT JOIN dim_roster AS r USING (player_id)
GROUP BY ALL
