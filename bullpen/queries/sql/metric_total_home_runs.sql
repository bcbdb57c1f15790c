-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CAST(coalesce(sum(total_home_runs), 0) AS BIGINT) AS total_home_runs
FROM player_performance_analysis
GROUP BY 1
