-- needs: stg_players, stg_teams, stg_salaries, stg_game_stats, int_pitcher_performance_trends, int_player_value_analysis, dim_roster, fct_player_salaries, player_performance_analysis, pitcher_salary_analysis
SELECT 'stg_salaries' AS model, player_id, count(*) AS row_count FROM stg_salaries WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM stg_players WHERE player_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'stg_game_stats' AS model, player_id, count(*) AS row_count FROM stg_game_stats WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM stg_players WHERE player_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'int_pitcher_performance_trends' AS model, player_id, count(*) AS row_count FROM int_pitcher_performance_trends WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM stg_players WHERE player_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'int_player_value_analysis' AS model, player_id, count(*) AS row_count FROM int_player_value_analysis WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM stg_players WHERE player_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'fct_player_salaries' AS model, player_id, count(*) AS row_count FROM fct_player_salaries WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM dim_roster WHERE player_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'player_performance_analysis' AS model, player_id, count(*) AS row_count FROM player_performance_analysis WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM dim_roster WHERE player_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'pitcher_salary_analysis' AS model, player_id, count(*) AS row_count FROM pitcher_salary_analysis WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM dim_roster WHERE player_id IS NOT NULL) GROUP BY 2
