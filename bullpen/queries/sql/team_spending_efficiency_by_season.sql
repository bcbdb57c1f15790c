-- needs: corrected_game_lines, player_seasons_at_grain
WITH lines AS (
  SELECT DISTINCT trim(player_id, ' ') AS player_id, year, salary, trim(team_id, ' ') AS team_id
  FROM raw_salaries WHERE year IS NOT NULL AND team_id IS NOT NULL
), paid AS (
  SELECT team_id, year, CAST(coalesce(sum(salary), 0) AS BIGINT) AS total_salary FROM lines GROUP BY ALL
), produced AS (
  SELECT team_id, year, CAST(coalesce(sum(total_home_runs), 0) AS BIGINT) AS total_home_runs,
         CAST(coalesce(sum(total_wins), 0) AS BIGINT) AS total_wins
  FROM (SELECT DISTINCT team_id, year, player_id FROM lines)
  LEFT JOIN player_seasons_at_grain USING (player_id, year) GROUP BY ALL
), names AS (
  SELECT trim(team_id, ' ') AS team_id, trim(city, ' ') || ' ' || trim(team_name, ' ') AS full_team_name
  FROM raw_teams
  QUALIFY row_number() OVER (PARTITION BY trim(team_id, ' ')
    ORDER BY loaded_at DESC, trim(city, ' ') || ' ' || trim(team_name, ' ') NULLS LAST) = 1
)
SELECT team_id, year, full_team_name, total_salary, total_home_runs, total_wins,
       total_salary / nullif(total_home_runs, 0) AS payroll_per_home_run,
       total_salary / nullif(total_wins, 0) AS payroll_per_win
FROM paid JOIN produced USING (team_id, year) LEFT JOIN names USING (team_id)
