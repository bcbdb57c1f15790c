-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CAST(coalesce(sum(total_home_runs), 0) AS BIGINT) AS total_home_runs,
       CAST(coalesce(sum(total_hits), 0) AS BIGINT) AS total_hits,
       CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS total_runs,
       CAST(coalesce(sum(total_rbi), 0) AS BIGINT) AS total_rbi,
       CAST(coalesce(sum(total_stolen_bases), 0) AS BIGINT) AS total_stolen_bases,
       CAST(coalesce(sum(total_wins), 0) AS BIGINT) AS total_wins,
       CAST(coalesce(sum(total_losses), 0) AS BIGINT) AS total_losses,
       CAST(coalesce(sum(total_saves), 0) AS BIGINT) AS total_saves,
       CAST(coalesce(sum(total_innings_pitched), 0) AS DECIMAL(25,1)) AS total_innings_pitched,
       CAST(coalesce(sum(total_strikeouts_pitched), 0) AS BIGINT) AS total_strikeouts_pitched,
       CAST(sum(season_batting_average) AS DOUBLE) / count(season_batting_average) AS average_batting_average,
       CAST(sum(season_era) AS DOUBLE) / count(season_era) AS average_era,
       CASE WHEN sum(total_losses) <> 0 THEN CAST(sum(total_wins) AS DOUBLE) / CAST(sum(total_losses) AS DOUBLE) END AS win_loss_ratio
FROM player_performance_analysis
GROUP BY 1
