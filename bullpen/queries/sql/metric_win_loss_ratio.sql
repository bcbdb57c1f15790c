-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CASE WHEN sum(total_losses) <> 0 THEN CAST(sum(total_wins) AS DOUBLE) / CAST(sum(total_losses) AS DOUBLE) END AS win_loss_ratio
FROM player_performance_analysis
GROUP BY 1
