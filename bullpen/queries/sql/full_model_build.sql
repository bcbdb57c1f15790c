-- needs: stg_players, stg_teams, stg_salaries, stg_game_stats, int_pitcher_performance_trends, int_player_value_analysis, dim_roster, fct_player_salaries, player_performance_analysis, pitcher_salary_analysis, time_spine_daily
SELECT 'stg_players' AS model, 'staging' AS layer, count(*) AS row_count FROM stg_players
UNION ALL
SELECT 'stg_teams' AS model, 'staging' AS layer, count(*) AS row_count FROM stg_teams
UNION ALL
SELECT 'stg_salaries' AS model, 'staging' AS layer, count(*) AS row_count FROM stg_salaries
UNION ALL
SELECT 'stg_game_stats' AS model, 'staging' AS layer, count(*) AS row_count FROM stg_game_stats
UNION ALL
SELECT 'int_pitcher_performance_trends' AS model, 'intermediate' AS layer, count(*) AS row_count FROM int_pitcher_performance_trends
UNION ALL
SELECT 'int_player_value_analysis' AS model, 'intermediate' AS layer, count(*) AS row_count FROM int_player_value_analysis
UNION ALL
SELECT 'dim_roster' AS model, 'mart' AS layer, count(*) AS row_count FROM dim_roster
UNION ALL
SELECT 'fct_player_salaries' AS model, 'mart' AS layer, count(*) AS row_count FROM fct_player_salaries
UNION ALL
SELECT 'player_performance_analysis' AS model, 'mart' AS layer, count(*) AS row_count FROM player_performance_analysis
UNION ALL
SELECT 'pitcher_salary_analysis' AS model, 'mart' AS layer, count(*) AS row_count FROM pitcher_salary_analysis
UNION ALL
SELECT 'time_spine_daily' AS model, 'mart' AS layer, count(*) AS row_count FROM time_spine_daily
