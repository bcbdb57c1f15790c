-- A delivery stays unless a later one differs from it in nothing but hits, earned runs and load time.
WITH delivered AS (
  SELECT DISTINCT * REPLACE (trim(game_id, ' ') AS game_id, trim(player_id, ' ') AS player_id,
                             trim(opponent_team_id, ' ') AS opponent_team_id)
  FROM raw_game_stats
)
SELECT d.* FROM delivered AS d
QUALIFY loaded_at = max(loaded_at) OVER (
  PARTITION BY game_id, player_id, game_date, opponent_team_id, at_bats, runs, home_runs, rbi, stolen_bases, walks,
               strikeouts, innings_pitched, hits_allowed, walks_allowed, strikeouts_pitched, win, loss, save)
