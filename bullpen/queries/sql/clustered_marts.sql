-- needs: dim_roster, fct_player_salaries, player_performance_analysis
SELECT player_id, CAST(sum(roster_records) AS BIGINT) AS roster_records, CAST(sum(contract_lines) AS BIGINT) AS contract_lines,
       CAST(sum(season_rows) AS BIGINT) AS season_rows, CAST(coalesce(sum(salary), 0) AS BIGINT) AS total_salary,
       CAST(coalesce(sum(home_runs), 0) AS BIGINT) AS total_home_runs, CAST(coalesce(sum(wins), 0) AS BIGINT) AS total_wins
FROM (
  SELECT player_id, 1 AS roster_records, 0 AS contract_lines, 0 AS season_rows, NULL AS salary, NULL AS home_runs, NULL AS wins
  FROM dim_roster
  UNION ALL SELECT player_id, 0, 1, 0, salary, NULL, NULL FROM fct_player_salaries
  UNION ALL SELECT player_id, 0, 0, 1, NULL, total_home_runs, total_wins FROM player_performance_analysis
) GROUP BY player_id
