-- needs: salary_by_position_and_season, salary_by_league_and_season, pitcher_performance_by_season, home_run_leaders_by_season, pitcher_cost_efficiency, batting_trends_by_season, salary_efficiency_by_season
SELECT 'salary_by_position_and_season' AS report, count(*) AS row_count FROM salary_by_position_and_season
UNION ALL
SELECT 'salary_by_league_and_season' AS report, count(*) AS row_count FROM salary_by_league_and_season
UNION ALL
SELECT 'pitcher_performance_by_season' AS report, count(*) AS row_count FROM pitcher_performance_by_season
UNION ALL
SELECT 'home_run_leaders_by_season' AS report, count(*) AS row_count FROM home_run_leaders_by_season
UNION ALL
SELECT 'pitcher_cost_efficiency' AS report, count(*) AS row_count FROM pitcher_cost_efficiency
UNION ALL
SELECT 'batting_trends_by_season' AS report, count(*) AS row_count FROM batting_trends_by_season
UNION ALL
SELECT 'salary_efficiency_by_season' AS report, count(*) AS row_count FROM salary_efficiency_by_season
