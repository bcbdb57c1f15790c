-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CAST(sum(cost_per_home_run) AS DOUBLE) / count(cost_per_home_run) AS salary_per_home_run
FROM player_performance_analysis
GROUP BY 1
