-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CAST(coalesce(sum(total_saves), 0) AS BIGINT) AS total_saves
FROM player_performance_analysis
GROUP BY 1
