-- needs: stg_players, stg_teams, stg_salaries, stg_game_stats, int_pitcher_performance_trends, int_player_value_analysis, dim_roster, fct_player_salaries, player_performance_analysis, pitcher_salary_analysis
SELECT 'stg_players' AS model, 'player_id' AS column_name, CAST(player_id AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_players WHERE player_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'stg_teams' AS model, 'team_id' AS column_name, CAST(team_id AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_teams WHERE team_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'dim_roster' AS model, 'player_id' AS column_name, CAST(player_id AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_roster WHERE player_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'fct_player_salaries' AS model, 'player_salary_id' AS column_name, CAST(player_salary_id AS VARCHAR) AS value, count(*) AS occurrences
FROM fct_player_salaries WHERE player_salary_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'player_performance_analysis' AS model, 'player_season_id' AS column_name, CAST(player_season_id AS VARCHAR) AS value, count(*) AS occurrences
FROM player_performance_analysis WHERE player_season_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
