-- needs: stg_game_stats_loaded, stg_players, stg_salaries_loaded
WITH seasons AS (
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
  FROM stg_game_stats_loaded
  GROUP BY 1, 2
)
SELECT ss.player_id || '_' || CAST(ss.year AS VARCHAR) AS player_season_id,
       ss.player_id, p.full_name, p.position, ss.year,
       ss.total_at_bats, ss.total_hits, ss.total_runs, ss.total_home_runs, ss.total_rbi,
       ss.total_stolen_bases, ss.total_walks, ss.total_strikeouts, ss.total_innings_pitched,
       ss.total_earned_runs, ss.total_hits_allowed, ss.total_walks_allowed,
       ss.total_strikeouts_pitched, ss.total_wins, ss.total_losses, ss.total_saves,
       ss.season_batting_average, ss.season_era, s.salary, s.salary_millions,
       CASE WHEN s.salary > 0 AND ss.total_hits > 0
            THEN CAST(round(CAST(s.salary AS DOUBLE) / ss.total_hits) AS BIGINT) END AS cost_per_hit,
       CASE WHEN s.salary > 0 AND ss.total_home_runs > 0
            THEN CAST(round(CAST(s.salary AS DOUBLE) / ss.total_home_runs) AS BIGINT) END AS cost_per_home_run,
       CASE WHEN s.salary > 0 AND ss.total_wins > 0
            THEN CAST(round(CAST(s.salary AS DOUBLE) / ss.total_wins) AS BIGINT) END AS cost_per_win,
       make_date(ss.year, 1, 1) AS season_date
FROM seasons ss
LEFT JOIN stg_players p ON ss.player_id = p.player_id
LEFT JOIN stg_salaries_loaded s ON ss.player_id = s.player_id AND ss.year = s.year
