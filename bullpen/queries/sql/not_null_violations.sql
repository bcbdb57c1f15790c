-- needs: stg_players, stg_teams, stg_salaries, stg_game_stats, int_pitcher_performance_trends, int_player_value_analysis, dim_roster, fct_player_salaries, player_performance_analysis, pitcher_salary_analysis
SELECT 'stg_players' AS model, 'player_id' AS column_name, count(*) AS null_rows FROM stg_players WHERE player_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_players' AS model, 'full_name' AS column_name, count(*) AS null_rows FROM stg_players WHERE full_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_players' AS model, 'position' AS column_name, count(*) AS null_rows FROM stg_players WHERE position IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_players' AS model, 'position_abbreviation' AS column_name, count(*) AS null_rows FROM stg_players WHERE position_abbreviation IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_teams' AS model, 'team_id' AS column_name, count(*) AS null_rows FROM stg_teams WHERE team_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_teams' AS model, 'team_name' AS column_name, count(*) AS null_rows FROM stg_teams WHERE team_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_teams' AS model, 'league' AS column_name, count(*) AS null_rows FROM stg_teams WHERE league IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_teams' AS model, 'division' AS column_name, count(*) AS null_rows FROM stg_teams WHERE division IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_salaries' AS model, 'player_id' AS column_name, count(*) AS null_rows FROM stg_salaries WHERE player_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_salaries' AS model, 'year' AS column_name, count(*) AS null_rows FROM stg_salaries WHERE year IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_salaries' AS model, 'salary' AS column_name, count(*) AS null_rows FROM stg_salaries WHERE salary IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_salaries' AS model, 'salary_millions' AS column_name, count(*) AS null_rows FROM stg_salaries WHERE salary_millions IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_game_stats' AS model, 'game_id' AS column_name, count(*) AS null_rows FROM stg_game_stats WHERE game_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_game_stats' AS model, 'player_id' AS column_name, count(*) AS null_rows FROM stg_game_stats WHERE player_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stg_game_stats' AS model, 'game_date' AS column_name, count(*) AS null_rows FROM stg_game_stats WHERE game_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'int_pitcher_performance_trends' AS model, 'player_id' AS column_name, count(*) AS null_rows FROM int_pitcher_performance_trends WHERE player_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'int_pitcher_performance_trends' AS model, 'game_date' AS column_name, count(*) AS null_rows FROM int_pitcher_performance_trends WHERE game_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'int_player_value_analysis' AS model, 'player_id' AS column_name, count(*) AS null_rows FROM int_player_value_analysis WHERE player_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'int_player_value_analysis' AS model, 'year' AS column_name, count(*) AS null_rows FROM int_player_value_analysis WHERE year IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_roster' AS model, 'player_id' AS column_name, count(*) AS null_rows FROM dim_roster WHERE player_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_roster' AS model, 'full_name' AS column_name, count(*) AS null_rows FROM dim_roster WHERE full_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_roster' AS model, 'position' AS column_name, count(*) AS null_rows FROM dim_roster WHERE position IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fct_player_salaries' AS model, 'player_salary_id' AS column_name, count(*) AS null_rows FROM fct_player_salaries WHERE player_salary_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fct_player_salaries' AS model, 'player_id' AS column_name, count(*) AS null_rows FROM fct_player_salaries WHERE player_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fct_player_salaries' AS model, 'year' AS column_name, count(*) AS null_rows FROM fct_player_salaries WHERE year IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fct_player_salaries' AS model, 'salary' AS column_name, count(*) AS null_rows FROM fct_player_salaries WHERE salary IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fct_player_salaries' AS model, 'salary_millions' AS column_name, count(*) AS null_rows FROM fct_player_salaries WHERE salary_millions IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'player_performance_analysis' AS model, 'player_season_id' AS column_name, count(*) AS null_rows FROM player_performance_analysis WHERE player_season_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'player_performance_analysis' AS model, 'player_id' AS column_name, count(*) AS null_rows FROM player_performance_analysis WHERE player_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'player_performance_analysis' AS model, 'year' AS column_name, count(*) AS null_rows FROM player_performance_analysis WHERE year IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'pitcher_salary_analysis' AS model, 'player_id' AS column_name, count(*) AS null_rows FROM pitcher_salary_analysis WHERE player_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'pitcher_salary_analysis' AS model, 'year' AS column_name, count(*) AS null_rows FROM pitcher_salary_analysis WHERE year IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'pitcher_salary_analysis' AS model, 'salary' AS column_name, count(*) AS null_rows FROM pitcher_salary_analysis WHERE salary IS NULL HAVING count(*) > 0
