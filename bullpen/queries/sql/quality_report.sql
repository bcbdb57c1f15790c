-- needs: stg_players, stg_teams, stg_salaries, stg_game_stats, int_pitcher_performance_trends, int_player_value_analysis, dim_roster, fct_player_salaries, player_performance_analysis, pitcher_salary_analysis
SELECT model, column_name, check_type, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status
FROM (
SELECT 'stg_players' AS model, 'player_id' AS column_name, 'unique' AS check_type, (SELECT count(*) FROM (SELECT player_id FROM stg_players WHERE player_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d) AS failures
UNION ALL
SELECT 'stg_players' AS model, 'player_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_players WHERE player_id IS NULL) AS failures
UNION ALL
SELECT 'stg_players' AS model, 'full_name' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_players WHERE full_name IS NULL) AS failures
UNION ALL
SELECT 'stg_players' AS model, 'position' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_players WHERE position IS NULL) AS failures
UNION ALL
SELECT 'stg_players' AS model, 'position_abbreviation' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_players WHERE position_abbreviation IS NULL) AS failures
UNION ALL
SELECT 'stg_players' AS model, 'position' AS column_name, 'accepted_values' AS check_type, (SELECT count(DISTINCT position) FROM stg_players WHERE position IS NOT NULL AND position NOT IN ('Pitcher', 'Catcher', 'First Base', 'Second Base', 'Third Base', 'Shortstop', 'Left Field', 'Center Field', 'Right Field')) AS failures
UNION ALL
SELECT 'stg_players' AS model, 'position_abbreviation' AS column_name, 'accepted_values' AS check_type, (SELECT count(DISTINCT position_abbreviation) FROM stg_players WHERE position_abbreviation IS NOT NULL AND position_abbreviation NOT IN ('P', 'C', '1B', '2B', '3B', 'SS', 'LF', 'CF', 'RF')) AS failures
UNION ALL
SELECT 'stg_teams' AS model, 'team_id' AS column_name, 'unique' AS check_type, (SELECT count(*) FROM (SELECT team_id FROM stg_teams WHERE team_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d) AS failures
UNION ALL
SELECT 'stg_teams' AS model, 'team_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_teams WHERE team_id IS NULL) AS failures
UNION ALL
SELECT 'stg_teams' AS model, 'team_name' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_teams WHERE team_name IS NULL) AS failures
UNION ALL
SELECT 'stg_teams' AS model, 'league' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_teams WHERE league IS NULL) AS failures
UNION ALL
SELECT 'stg_teams' AS model, 'division' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_teams WHERE division IS NULL) AS failures
UNION ALL
SELECT 'stg_teams' AS model, 'league' AS column_name, 'accepted_values' AS check_type, (SELECT count(DISTINCT league) FROM stg_teams WHERE league IS NOT NULL AND league NOT IN ('National', 'American')) AS failures
UNION ALL
SELECT 'stg_salaries' AS model, 'player_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_salaries WHERE player_id IS NULL) AS failures
UNION ALL
SELECT 'stg_salaries' AS model, 'year' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_salaries WHERE year IS NULL) AS failures
UNION ALL
SELECT 'stg_salaries' AS model, 'salary' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_salaries WHERE salary IS NULL) AS failures
UNION ALL
SELECT 'stg_salaries' AS model, 'salary_millions' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_salaries WHERE salary_millions IS NULL) AS failures
UNION ALL
SELECT 'stg_salaries' AS model, 'player_id' AS column_name, 'relationships' AS check_type, (SELECT count(*) FROM stg_salaries WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM stg_players WHERE player_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'stg_game_stats' AS model, 'game_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_game_stats WHERE game_id IS NULL) AS failures
UNION ALL
SELECT 'stg_game_stats' AS model, 'player_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_game_stats WHERE player_id IS NULL) AS failures
UNION ALL
SELECT 'stg_game_stats' AS model, 'game_date' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM stg_game_stats WHERE game_date IS NULL) AS failures
UNION ALL
SELECT 'stg_game_stats' AS model, 'player_id' AS column_name, 'relationships' AS check_type, (SELECT count(*) FROM stg_game_stats WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM stg_players WHERE player_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'int_pitcher_performance_trends' AS model, 'player_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM int_pitcher_performance_trends WHERE player_id IS NULL) AS failures
UNION ALL
SELECT 'int_pitcher_performance_trends' AS model, 'game_date' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM int_pitcher_performance_trends WHERE game_date IS NULL) AS failures
UNION ALL
SELECT 'int_pitcher_performance_trends' AS model, 'quality_start' AS column_name, 'accepted_values' AS check_type, (SELECT count(DISTINCT quality_start) FROM int_pitcher_performance_trends WHERE quality_start IS NOT NULL AND quality_start NOT IN (0, 1)) AS failures
UNION ALL
SELECT 'int_pitcher_performance_trends' AS model, 'player_id' AS column_name, 'relationships' AS check_type, (SELECT count(*) FROM int_pitcher_performance_trends WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM stg_players WHERE player_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'int_player_value_analysis' AS model, 'player_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM int_player_value_analysis WHERE player_id IS NULL) AS failures
UNION ALL
SELECT 'int_player_value_analysis' AS model, 'year' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM int_player_value_analysis WHERE year IS NULL) AS failures
UNION ALL
SELECT 'int_player_value_analysis' AS model, 'player_id' AS column_name, 'relationships' AS check_type, (SELECT count(*) FROM int_player_value_analysis WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM stg_players WHERE player_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'dim_roster' AS model, 'player_id' AS column_name, 'unique' AS check_type, (SELECT count(*) FROM (SELECT player_id FROM dim_roster WHERE player_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d) AS failures
UNION ALL
SELECT 'dim_roster' AS model, 'player_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM dim_roster WHERE player_id IS NULL) AS failures
UNION ALL
SELECT 'dim_roster' AS model, 'full_name' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM dim_roster WHERE full_name IS NULL) AS failures
UNION ALL
SELECT 'dim_roster' AS model, 'position' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM dim_roster WHERE position IS NULL) AS failures
UNION ALL
SELECT 'dim_roster' AS model, 'is_pitcher' AS column_name, 'accepted_values' AS check_type, (SELECT count(DISTINCT is_pitcher) FROM dim_roster WHERE is_pitcher IS NOT NULL AND is_pitcher NOT IN (true, false)) AS failures
UNION ALL
SELECT 'fct_player_salaries' AS model, 'player_salary_id' AS column_name, 'unique' AS check_type, (SELECT count(*) FROM (SELECT player_salary_id FROM fct_player_salaries WHERE player_salary_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d) AS failures
UNION ALL
SELECT 'fct_player_salaries' AS model, 'player_salary_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM fct_player_salaries WHERE player_salary_id IS NULL) AS failures
UNION ALL
SELECT 'fct_player_salaries' AS model, 'player_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM fct_player_salaries WHERE player_id IS NULL) AS failures
UNION ALL
SELECT 'fct_player_salaries' AS model, 'year' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM fct_player_salaries WHERE year IS NULL) AS failures
UNION ALL
SELECT 'fct_player_salaries' AS model, 'salary' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM fct_player_salaries WHERE salary IS NULL) AS failures
UNION ALL
SELECT 'fct_player_salaries' AS model, 'salary_millions' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM fct_player_salaries WHERE salary_millions IS NULL) AS failures
UNION ALL
SELECT 'fct_player_salaries' AS model, 'is_pitcher' AS column_name, 'accepted_values' AS check_type, (SELECT count(DISTINCT is_pitcher) FROM fct_player_salaries WHERE is_pitcher IS NOT NULL AND is_pitcher NOT IN (true, false)) AS failures
UNION ALL
SELECT 'fct_player_salaries' AS model, 'player_id' AS column_name, 'relationships' AS check_type, (SELECT count(*) FROM fct_player_salaries WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM dim_roster WHERE player_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'player_performance_analysis' AS model, 'player_season_id' AS column_name, 'unique' AS check_type, (SELECT count(*) FROM (SELECT player_season_id FROM player_performance_analysis WHERE player_season_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d) AS failures
UNION ALL
SELECT 'player_performance_analysis' AS model, 'player_season_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM player_performance_analysis WHERE player_season_id IS NULL) AS failures
UNION ALL
SELECT 'player_performance_analysis' AS model, 'player_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM player_performance_analysis WHERE player_id IS NULL) AS failures
UNION ALL
SELECT 'player_performance_analysis' AS model, 'year' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM player_performance_analysis WHERE year IS NULL) AS failures
UNION ALL
SELECT 'player_performance_analysis' AS model, 'player_id' AS column_name, 'relationships' AS check_type, (SELECT count(*) FROM player_performance_analysis WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM dim_roster WHERE player_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'pitcher_salary_analysis' AS model, 'player_id' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM pitcher_salary_analysis WHERE player_id IS NULL) AS failures
UNION ALL
SELECT 'pitcher_salary_analysis' AS model, 'year' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM pitcher_salary_analysis WHERE year IS NULL) AS failures
UNION ALL
SELECT 'pitcher_salary_analysis' AS model, 'salary' AS column_name, 'not_null' AS check_type, (SELECT count(*) FROM pitcher_salary_analysis WHERE salary IS NULL) AS failures
UNION ALL
SELECT 'pitcher_salary_analysis' AS model, 'player_id' AS column_name, 'relationships' AS check_type, (SELECT count(*) FROM pitcher_salary_analysis WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM dim_roster WHERE player_id IS NOT NULL)) AS failures
) c
