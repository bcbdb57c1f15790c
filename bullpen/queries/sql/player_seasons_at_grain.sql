-- needs: corrected_game_lines
WITH totals AS (
  SELECT player_id, CAST(year(game_date) AS INTEGER) AS year,
         CAST(sum(at_bats) AS BIGINT) AS total_at_bats, CAST(sum(hits) AS BIGINT) AS total_hits,
         CAST(sum(runs) AS BIGINT) AS total_runs, CAST(sum(home_runs) AS BIGINT) AS total_home_runs,
         CAST(sum(rbi) AS BIGINT) AS total_rbi, CAST(sum(stolen_bases) AS BIGINT) AS total_stolen_bases,
         CAST(sum(walks) AS BIGINT) AS total_walks, CAST(sum(strikeouts) AS BIGINT) AS total_strikeouts,
         sum(innings_pitched) AS total_innings_pitched, CAST(sum(earned_runs) AS BIGINT) AS total_earned_runs,
         CAST(sum(hits_allowed) AS BIGINT) AS total_hits_allowed,
         CAST(sum(walks_allowed) AS BIGINT) AS total_walks_allowed,
         CAST(sum(strikeouts_pitched) AS BIGINT) AS total_strikeouts_pitched, CAST(sum(win) AS BIGINT) AS total_wins,
         CAST(sum(loss) AS BIGINT) AS total_losses, CAST(sum(save) AS BIGINT) AS total_saves
  FROM corrected_game_lines WHERE player_id IS NOT NULL AND game_date IS NOT NULL GROUP BY ALL
), names AS (
  SELECT trim(player_id, ' ') AS player_id, trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
         trim(position, ' ') AS position, loaded_at
  FROM raw_players
  QUALIFY row_number() OVER (PARTITION BY trim(player_id, ' ')
    ORDER BY loaded_at DESC, trim(first_name, ' ') || ' ' || trim(last_name, ' ') NULLS LAST,
             trim(position, ' ') NULLS LAST) = 1
), pay AS (
  SELECT player_id, year, CAST(sum(salary) AS BIGINT) AS salary
  FROM (SELECT DISTINCT trim(player_id, ' ') AS player_id, year, salary, trim(team_id, ' ') AS team_id FROM raw_salaries)
  GROUP BY ALL
)
SELECT t.player_id || '_' || t.year AS player_season_id, t.player_id, n.full_name, n.position, t.year,
       t.* EXCLUDE (player_id, year),
       CASE WHEN total_at_bats > 0 THEN CAST(round(total_hits / total_at_bats) AS BIGINT) END AS season_batting_average,
       CASE WHEN total_innings_pitched > 0
            THEN CAST(round(total_earned_runs * 9 / CAST(total_innings_pitched AS DOUBLE)) AS BIGINT) END AS season_era,
       p.salary, CAST(p.salary / 1000000 AS DECIMAL(18, 6)) AS salary_millions,
       CASE WHEN p.salary > 0 AND total_hits > 0 THEN CAST(round(p.salary / total_hits) AS BIGINT) END AS cost_per_hit,
       CASE WHEN p.salary > 0 AND total_home_runs > 0
            THEN CAST(round(p.salary / total_home_runs) AS BIGINT) END AS cost_per_home_run,
       CASE WHEN p.salary > 0 AND total_wins > 0 THEN CAST(round(p.salary / total_wins) AS BIGINT) END AS cost_per_win,
       make_date(t.year, 1, 1) AS season_date
FROM totals AS t LEFT JOIN names AS n USING (player_id)
LEFT JOIN pay AS p ON p.player_id = t.player_id AND p.year = t.year
