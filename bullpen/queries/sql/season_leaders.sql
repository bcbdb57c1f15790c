-- needs: corrected_game_lines, player_seasons_at_grain
WITH ranked AS (
  SELECT year, category, rank() OVER (PARTITION BY year, category ORDER BY value DESC) AS place, player_id, full_name, value
  FROM (SELECT year, player_id, full_name, total_home_runs, total_hits, total_runs, total_rbi, total_stolen_bases, total_wins,
               total_saves, total_strikeouts_pitched FROM player_seasons_at_grain)
  UNPIVOT (value FOR category IN (COLUMNS('^total_')))
)
SELECT * FROM ranked WHERE place <= 10 AND value > 0
