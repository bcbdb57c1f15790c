-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CAST(sum(season_batting_average) AS DOUBLE) / count(season_batting_average) AS average_batting_average
FROM player_performance_analysis
GROUP BY 1
