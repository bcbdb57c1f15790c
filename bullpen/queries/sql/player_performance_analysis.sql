-- needs: stg_game_stats, stg_players, stg_salaries
-- Roster and salary rows are attached to whole seasons, so only their repeats multiply rows.
SELECT s.player_id || '_' || s.year AS player_season_id, s.player_id, r.full_name, r.position, s.year,
       s.* EXCLUDE (player_id, year),
       CASE WHEN s.total_at_bats > 0
            THEN CAST(round(CAST(s.total_hits AS DOUBLE) / s.total_at_bats) AS BIGINT) END AS season_batting_average,
       CASE WHEN s.total_innings_pitched > 0
            THEN CAST(round(9 * CAST(s.total_earned_runs AS DOUBLE) / CAST(s.total_innings_pitched AS DOUBLE)) AS BIGINT)
       END AS season_era,
       pay.salary, pay.salary_millions,
       CASE WHEN pay.salary > 0 AND s.total_hits > 0
            THEN CAST(round(CAST(pay.salary AS DOUBLE) / s.total_hits) AS BIGINT) END AS cost_per_hit,
       CASE WHEN pay.salary > 0 AND s.total_home_runs > 0
            THEN CAST(round(CAST(pay.salary AS DOUBLE) / s.total_home_runs) AS BIGINT) END AS cost_per_home_run,
       CASE WHEN pay.salary > 0 AND s.total_wins > 0
            THEN CAST(round(CAST(pay.salary AS DOUBLE) / s.total_wins) AS BIGINT) END AS cost_per_win,
       make_date(s.year, 1, 1) AS season_date
FROM (
  SELECT player_id, CAST(year(game_date) AS INTEGER) AS year,
         CAST(sum(at_bats) AS BIGINT) AS total_at_bats, CAST(sum(hits) AS BIGINT) AS total_hits,
         CAST(sum(runs) AS BIGINT) AS total_runs, CAST(sum(home_runs) AS BIGINT) AS total_home_runs,
         CAST(sum(rbi) AS BIGINT) AS total_rbi, CAST(sum(stolen_bases) AS BIGINT) AS total_stolen_bases,
         CAST(sum(walks) AS BIGINT) AS total_walks, CAST(sum(strikeouts) AS BIGINT) AS total_strikeouts,
         sum(innings_pitched) AS total_innings_pitched, CAST(sum(earned_runs) AS BIGINT) AS total_earned_runs,
         CAST(sum(hits_allowed) AS BIGINT) AS total_hits_allowed, CAST(sum(walks_allowed) AS BIGINT) AS total_walks_allowed,
         CAST(sum(strikeouts_pitched) AS BIGINT) AS total_strikeouts_pitched, CAST(sum(win) AS BIGINT) AS total_wins,
         CAST(sum(loss) AS BIGINT) AS total_losses, CAST(sum(save) AS BIGINT) AS total_saves
  FROM stg_game_stats GROUP BY 1, 2
) AS s
LEFT JOIN stg_players AS r USING (player_id)
LEFT JOIN stg_salaries AS pay ON pay.player_id = s.player_id AND pay.year = s.year
