-- needs: player_performance_analysis
SELECT season_date AS player_season__season_date__year,
       CAST(coalesce(sum(total_hits), 0) AS BIGINT) AS total_hits,
       CAST(coalesce(sum(total_home_runs), 0) AS BIGINT) AS total_home_runs,
       CAST(coalesce(sum(total_rbi), 0) AS BIGINT) AS total_rbi,
       CAST(coalesce(sum(total_stolen_bases), 0) AS BIGINT) AS total_stolen_bases,
       CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS total_runs,
       CAST(sum(season_batting_average) AS DOUBLE) / count(season_batting_average) AS average_batting_average
FROM player_performance_analysis
GROUP BY 1
