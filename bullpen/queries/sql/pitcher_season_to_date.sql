-- needs: stg_game_stats, stg_players, int_pitcher_performance_trends
SELECT player_id, game_date, innings_to_date, earned_runs_to_date, strikeouts_to_date, quality_starts_to_date,
       CAST(round(9 * earned_runs_to_date / CAST(innings_to_date AS DOUBLE)) AS BIGINT) AS era_to_date
FROM (
  SELECT DISTINCT player_id, game_date, sum(innings_pitched) OVER so_far AS innings_to_date,
         CAST(sum(earned_runs) OVER so_far AS BIGINT) AS earned_runs_to_date,
         CAST(sum(strikeouts_pitched) OVER so_far AS BIGINT) AS strikeouts_to_date,
         CAST(sum(quality_start) OVER so_far AS BIGINT) AS quality_starts_to_date
  FROM int_pitcher_performance_trends WHERE game_date IS NOT NULL
  WINDOW so_far AS (PARTITION BY player_id, year(game_date) ORDER BY game_date)
)
