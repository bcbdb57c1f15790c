-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CAST(sum(cost_per_win) AS DOUBLE) / count(cost_per_win) AS salary_per_win
FROM player_performance_analysis
GROUP BY 1
