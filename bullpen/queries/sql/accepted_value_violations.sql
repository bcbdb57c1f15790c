-- needs: stg_players, stg_teams, stg_salaries, stg_game_stats, int_pitcher_performance_trends, int_player_value_analysis, dim_roster, fct_player_salaries, player_performance_analysis, pitcher_salary_analysis
SELECT 'stg_players' AS model, 'position' AS column_name, CAST(position AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_players WHERE position IS NOT NULL AND position NOT IN ('Pitcher', 'Catcher', 'First Base', 'Second Base', 'Third Base', 'Shortstop', 'Left Field', 'Center Field', 'Right Field') GROUP BY 3
UNION ALL
SELECT 'stg_players' AS model, 'position_abbreviation' AS column_name, CAST(position_abbreviation AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_players WHERE position_abbreviation IS NOT NULL AND position_abbreviation NOT IN ('P', 'C', '1B', '2B', '3B', 'SS', 'LF', 'CF', 'RF') GROUP BY 3
UNION ALL
SELECT 'stg_teams' AS model, 'league' AS column_name, CAST(league AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_teams WHERE league IS NOT NULL AND league NOT IN ('National', 'American') GROUP BY 3
UNION ALL
SELECT 'int_pitcher_performance_trends' AS model, 'quality_start' AS column_name, CAST(quality_start AS VARCHAR) AS value, count(*) AS occurrences
FROM int_pitcher_performance_trends WHERE quality_start IS NOT NULL AND quality_start NOT IN (0, 1) GROUP BY 3
UNION ALL
SELECT 'dim_roster' AS model, 'is_pitcher' AS column_name, CAST(is_pitcher AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_roster WHERE is_pitcher IS NOT NULL AND is_pitcher NOT IN (true, false) GROUP BY 3
UNION ALL
SELECT 'fct_player_salaries' AS model, 'is_pitcher' AS column_name, CAST(is_pitcher AS VARCHAR) AS value, count(*) AS occurrences
FROM fct_player_salaries WHERE is_pitcher IS NOT NULL AND is_pitcher NOT IN (true, false) GROUP BY 3
