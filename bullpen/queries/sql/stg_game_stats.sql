-- needs:
SELECT game_id, player_id, game_date, opponent_team_id, at_bats, hits, runs, home_runs, rbi,
       stolen_bases, walks, strikeouts, innings_pitched, earned_runs, hits_allowed, walks_allowed,
       strikeouts_pitched, win, loss, save,
       CASE WHEN at_bats > 0 THEN CAST(round(CAST(hits AS DOUBLE) / at_bats) AS BIGINT) END AS batting_average,
       CASE WHEN at_bats > 0 THEN CAST(round(CAST(hits + walks AS DOUBLE) / (at_bats + walks)) AS BIGINT) END AS on_base_percentage,
       CASE WHEN innings_pitched > 0 THEN CAST(round(CAST(earned_runs AS DOUBLE) * 9 / CAST(innings_pitched AS DOUBLE)) AS BIGINT) END AS era,
       CASE WHEN innings_pitched > 0 THEN CAST(round(CAST(hits_allowed + walks_allowed AS DOUBLE) * 9 / CAST(innings_pitched AS DOUBLE)) AS BIGINT) END AS whip
FROM (
  SELECT trim(game_id) AS game_id, trim(player_id) AS player_id, game_date,
         trim(opponent_team_id) AS opponent_team_id, at_bats, hits, runs, home_runs, rbi,
         stolen_bases, walks, strikeouts, innings_pitched, earned_runs, hits_allowed,
         walks_allowed, strikeouts_pitched, win, loss, save
  FROM raw_game_stats
) g
