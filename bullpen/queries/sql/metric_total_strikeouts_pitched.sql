-- needs: player_performance_analysis
SELECT season_date AS metric_time__year,
       CAST(coalesce(sum(total_strikeouts_pitched), 0) AS BIGINT) AS total_strikeouts_pitched
FROM player_performance_analysis
GROUP BY 1
