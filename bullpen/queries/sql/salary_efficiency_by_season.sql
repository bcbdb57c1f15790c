-- needs: player_performance_analysis, fct_player_salaries
WITH pay AS (
  SELECT season_date AS k, CAST(coalesce(sum(salary_millions), 0) AS DECIMAL(38,6)) AS total_salary_millions
  FROM fct_player_salaries GROUP BY 1
),
games AS (
  SELECT season_date AS k,
         CAST(sum(cost_per_hit) AS DOUBLE) / count(cost_per_hit) AS salary_per_hit,
         CAST(sum(cost_per_home_run) AS DOUBLE) / count(cost_per_home_run) AS salary_per_home_run,
         CAST(sum(cost_per_win) AS DOUBLE) / count(cost_per_win) AS salary_per_win
  FROM player_performance_analysis GROUP BY 1
)
SELECT coalesce(p.k, g.k) AS metric_time__year,
       coalesce(p.total_salary_millions, CAST(0 AS DECIMAL(38,6))) AS total_salary_millions,
       g.salary_per_hit, g.salary_per_home_run, g.salary_per_win
FROM pay p FULL OUTER JOIN games g ON p.k IS NOT DISTINCT FROM g.k
