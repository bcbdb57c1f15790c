-- needs: fct_player_salaries, time_spine_daily
WITH yearly AS (
  SELECT league, year, sum(salary) AS v FROM fct_player_salaries WHERE year IS NOT NULL GROUP BY ALL
),
spine AS (SELECT DISTINCT CAST(year(date_day) AS INTEGER) AS y FROM time_spine_daily)
SELECT y.league AS player_salary__league, make_date(s.y, 1, 1) AS metric_time__year,
       CAST(coalesce(sum(y.v), 0) AS BIGINT) AS cumulative_salary
FROM yearly y JOIN spine s ON y.year <= s.y
GROUP BY 1, 2
