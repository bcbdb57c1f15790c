-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CAST(coalesce(sum(total_losses), 0) AS BIGINT) AS total_losses
FROM player_performance_analysis
GROUP BY 1
