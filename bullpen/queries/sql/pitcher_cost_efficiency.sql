-- needs: player_performance_analysis, fct_player_salaries, dim_roster
WITH games AS (
  SELECT r.full_name AS k1, f.season_date AS k2,
         CAST(coalesce(sum(f.total_wins), 0) AS BIGINT) AS total_wins,
         CAST(sum(f.season_era) AS DOUBLE) / count(f.season_era) AS average_era,
         CAST(sum(f.cost_per_win) AS DOUBLE) / count(f.cost_per_win) AS salary_per_win
  FROM player_performance_analysis f
  LEFT JOIN (SELECT player_id, full_name FROM dim_roster) r ON f.player_id = r.player_id
  GROUP BY 1, 2
),
pay AS (
  SELECT r.full_name AS k1, f.season_date AS k2,
         CAST(coalesce(sum(f.salary_millions), 0) AS DECIMAL(38,6)) AS total_salary_millions
  FROM fct_player_salaries f
  LEFT JOIN (SELECT player_id, full_name FROM dim_roster) r ON f.player_id = r.player_id
  GROUP BY 1, 2
)
SELECT coalesce(g.k1, p.k1) AS player__full_name, coalesce(g.k2, p.k2) AS metric_time__year,
       coalesce(g.total_wins, 0) AS total_wins, g.average_era,
       coalesce(p.total_salary_millions, CAST(0 AS DECIMAL(38,6))) AS total_salary_millions,
       g.salary_per_win
FROM games g
FULL OUTER JOIN pay p ON g.k1 IS NOT DISTINCT FROM p.k1 AND g.k2 IS NOT DISTINCT FROM p.k2
