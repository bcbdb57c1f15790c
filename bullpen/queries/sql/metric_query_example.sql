-- needs: fct_player_salaries, player_performance_analysis, dim_roster
WITH pay AS (
  SELECT r.position AS k1, f.season_date AS k2,
         CAST(coalesce(sum(f.salary), 0) AS BIGINT) AS total_salary,
         CAST(count(f.player_salary_id) AS BIGINT) AS contract_count
  FROM fct_player_salaries f
  LEFT JOIN (SELECT player_id, position FROM dim_roster) r ON f.player_id = r.player_id
  GROUP BY 1, 2
),
games AS (
  SELECT r.position AS k1, f.season_date AS k2,
         CAST(coalesce(sum(f.total_home_runs), 0) AS BIGINT) AS total_home_runs,
         CAST(coalesce(sum(f.total_wins), 0) AS BIGINT) AS total_wins,
         CASE WHEN sum(f.total_losses) <> 0
              THEN CAST(sum(f.total_wins) AS DOUBLE) / CAST(sum(f.total_losses) AS DOUBLE) END AS win_loss_ratio,
         CAST(sum(f.season_era) AS DOUBLE) / count(f.season_era) AS average_era
  FROM player_performance_analysis f
  LEFT JOIN (SELECT player_id, position FROM dim_roster) r ON f.player_id = r.player_id
  GROUP BY 1, 2
)
SELECT coalesce(p.k1, g.k1) AS player__position, coalesce(p.k2, g.k2) AS metric_time__year,
       coalesce(p.total_salary, 0) AS total_salary, coalesce(p.contract_count, 0) AS contract_count,
       coalesce(g.total_home_runs, 0) AS total_home_runs, coalesce(g.total_wins, 0) AS total_wins,
       g.win_loss_ratio, g.average_era
FROM pay p FULL OUTER JOIN games g ON p.k1 IS NOT DISTINCT FROM g.k1 AND p.k2 IS NOT DISTINCT FROM g.k2
