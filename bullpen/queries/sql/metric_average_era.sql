-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CAST(sum(season_era) AS DOUBLE) / count(season_era) AS average_era
FROM player_performance_analysis
GROUP BY 1
