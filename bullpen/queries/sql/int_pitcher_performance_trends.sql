-- needs: stg_game_stats, stg_players
-- One row per pitched line and pitcher's roster row; season figures run over the same rows.
SELECT player_id, full_name, game_date, innings_pitched, earned_runs, hits_allowed, walks_allowed,
       strikeouts_pitched, win, loss, save,
       CAST(round(strikeouts_pitched / CAST(innings_pitched AS DOUBLE) * 9) AS BIGINT) AS k_per_9,
       CAST(round(walks_allowed / CAST(innings_pitched AS DOUBLE) * 9) AS BIGINT) AS bb_per_9,
       CAST(round(hits_allowed / CAST(innings_pitched AS DOUBLE) * 9) AS BIGINT) AS h_per_9,
       quality_start,
       50 + 2 * innings_pitched + strikeouts_pitched - 2 * (hits_allowed + walks_allowed) - 4 * earned_runs
         AS game_score,
       CASE WHEN game_date IS NOT NULL THEN sum(innings_pitched) OVER season END AS season_innings,
       CASE WHEN game_date IS NOT NULL THEN CAST(sum(earned_runs) OVER season AS BIGINT) END AS season_earned_runs,
       CASE WHEN game_date IS NOT NULL THEN CAST(sum(strikeouts_pitched) OVER season AS BIGINT) END AS season_strikeouts,
       CASE WHEN game_date IS NOT NULL THEN CAST(sum(quality_start) OVER season AS BIGINT) END AS season_quality_starts,
       CASE WHEN game_date IS NOT NULL THEN CAST(round(
         9 * CAST(sum(earned_runs) OVER season AS DOUBLE) / CAST(sum(innings_pitched) OVER season AS DOUBLE)
       ) AS BIGINT) END AS season_era
FROM (
  SELECT g.*, p.full_name,
         CAST(coalesce(g.innings_pitched >= 6 AND g.earned_runs <= 3, false) AS BIGINT) AS quality_start
  FROM stg_game_stats AS g, stg_players AS p
  WHERE p.player_id = g.player_id AND p.position = 'Pitcher' AND g.innings_pitched > 0
) AS pitched
WINDOW season AS (PARTITION BY player_id, year(game_date))
ORDER BY game_date DESC NULLS FIRST, game_score DESC NULLS FIRST
