-- needs: corrected_game_lines, player_seasons_at_grain
SELECT player_id, year, COLUMNS('^total_'), season_batting_average, season_era FROM player_seasons_at_grain
