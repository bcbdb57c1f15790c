-- needs: player_performance_analysis
SELECT position AS player_season__position,
       season_date AS player_season__season_date__year,
       CAST(coalesce(sum(total_wins), 0) AS BIGINT) AS total_wins,
       CAST(coalesce(sum(total_losses), 0) AS BIGINT) AS total_losses,
       CASE WHEN sum(total_losses) <> 0 THEN CAST(sum(total_wins) AS DOUBLE) / CAST(sum(total_losses) AS DOUBLE) END AS win_loss_ratio
FROM player_performance_analysis
GROUP BY 1, 2
