-- needs: player_performance_analysis, time_spine_daily
WITH yearly AS (
  SELECT position, year, sum(total_home_runs) AS v
  FROM player_performance_analysis WHERE year IS NOT NULL GROUP BY ALL
),
spine AS (SELECT DISTINCT CAST(year(date_day) AS INTEGER) AS y FROM time_spine_daily)
SELECT y.position AS player_season__position, make_date(s.y, 1, 1) AS metric_time__year,
       CAST(coalesce(sum(y.v), 0) AS BIGINT) AS cumulative_home_runs
FROM yearly y JOIN spine s ON y.year <= s.y
GROUP BY 1, 2
