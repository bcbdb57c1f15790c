-- needs: player_performance_analysis, dim_roster
SELECT r.full_name AS player__full_name,
       f.season_date AS metric_time__year,
       CAST(coalesce(sum(f.total_home_runs), 0) AS BIGINT) AS total_home_runs,
       CAST(coalesce(sum(f.total_rbi), 0) AS BIGINT) AS total_rbi,
       CAST(sum(f.cost_per_home_run) AS DOUBLE) / count(f.cost_per_home_run) AS salary_per_home_run
FROM player_performance_analysis f LEFT JOIN (SELECT player_id, full_name FROM dim_roster) r ON f.player_id = r.player_id
GROUP BY 1, 2
