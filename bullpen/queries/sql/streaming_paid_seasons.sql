-- needs: stg_salaries, stg_game_stats
WITH games AS (
  SELECT player_id, CAST(year(game_date) AS INTEGER) AS year, count(*) AS game_lines, CAST(sum(hits) AS BIGINT) AS total_hits,
         CAST(sum(home_runs) AS BIGINT) AS total_home_runs, CAST(sum(win) AS BIGINT) AS total_wins
  FROM stg_game_stats GROUP BY 1, 2
)
SELECT s.player_id, s.year, s.team_id, s.salary, g.game_lines, g.total_hits, g.total_home_runs, g.total_wins,
       CASE WHEN salary > 0 AND total_hits > 0 THEN CAST(round(salary / total_hits) AS BIGINT) END AS cost_per_hit,
       CASE WHEN salary > 0 AND total_home_runs > 0 THEN CAST(round(salary / total_home_runs) AS BIGINT) END AS cost_per_home_run,
       CASE WHEN salary > 0 AND total_wins > 0 THEN CAST(round(salary / total_wins) AS BIGINT) END AS cost_per_win
FROM stg_salaries AS s JOIN games AS g ON s.player_id = g.player_id AND s.year = g.year
