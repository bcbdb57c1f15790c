-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CAST(coalesce(sum(total_innings_pitched), 0) AS DECIMAL(25,1)) AS total_innings_pitched
FROM player_performance_analysis
GROUP BY 1
