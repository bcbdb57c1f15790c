-- needs: stg_game_stats
SELECT player_id, CAST(year(game_date) AS INTEGER) AS year,
         CAST(sum(at_bats) AS BIGINT) AS total_at_bats,
         CAST(sum(hits) AS BIGINT) AS total_hits,
         CAST(sum(runs) AS BIGINT) AS total_runs,
         CAST(sum(home_runs) AS BIGINT) AS total_home_runs,
         CAST(sum(rbi) AS BIGINT) AS total_rbi,
         CAST(sum(stolen_bases) AS BIGINT) AS total_stolen_bases,
         CAST(sum(walks) AS BIGINT) AS total_walks,
         CAST(sum(strikeouts) AS BIGINT) AS total_strikeouts,
         CAST(sum(innings_pitched) AS DECIMAL(15,1)) AS total_innings_pitched,
         CAST(sum(earned_runs) AS BIGINT) AS total_earned_runs,
         CAST(sum(hits_allowed) AS BIGINT) AS total_hits_allowed,
         CAST(sum(walks_allowed) AS BIGINT) AS total_walks_allowed,
         CAST(sum(strikeouts_pitched) AS BIGINT) AS total_strikeouts_pitched,
         CAST(sum(win) AS BIGINT) AS total_wins,
         CAST(sum(loss) AS BIGINT) AS total_losses,
         CAST(sum(save) AS BIGINT) AS total_saves,
         CASE WHEN sum(at_bats) > 0
              THEN CAST(round(CAST(sum(hits) AS DOUBLE) / sum(at_bats)) AS BIGINT) END AS season_batting_average,
         CASE WHEN sum(innings_pitched) > 0
              THEN CAST(round(CAST(sum(earned_runs) AS DOUBLE) * 9 / CAST(sum(innings_pitched) AS DOUBLE)) AS BIGINT) END AS season_era
  FROM stg_game_stats
  GROUP BY 1, 2
