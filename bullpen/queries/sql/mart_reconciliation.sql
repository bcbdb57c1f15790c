-- needs: stg_game_stats, stg_players, stg_salaries, stg_teams, fct_player_salaries, player_performance_analysis
WITH source AS (
  SELECT 'total_salary' AS metric, year, CAST(salary AS DECIMAL(38, 1)) AS amount FROM raw_salaries
  UNION ALL
  SELECT unnest(['total_home_runs', 'total_hits', 'total_runs', 'total_rbi', 'total_stolen_bases', 'total_wins',
                 'total_losses', 'total_saves', 'total_innings_pitched', 'total_strikeouts_pitched']),
         CAST(year(game_date) AS INTEGER),
         unnest([CAST(home_runs AS DECIMAL(38, 1)), hits, runs, rbi, stolen_bases, win, loss, save, innings_pitched,
                 strikeouts_pitched])
  FROM raw_game_stats
), mart AS (
  SELECT 'total_salary' AS metric, year, CAST(salary AS DECIMAL(38, 1)) AS amount FROM fct_player_salaries
  UNION ALL
  SELECT unnest(['total_home_runs', 'total_hits', 'total_runs', 'total_rbi', 'total_stolen_bases', 'total_wins',
                 'total_losses', 'total_saves', 'total_innings_pitched', 'total_strikeouts_pitched']),
         year,
         unnest([CAST(total_home_runs AS DECIMAL(38, 1)), total_hits, total_runs, total_rbi, total_stolen_bases,
                 total_wins, total_losses, total_saves, total_innings_pitched, total_strikeouts_pitched])
  FROM player_performance_analysis
)
SELECT s.metric, s.year, s.total AS source_total, coalesce(m.total, 0) AS mart_total,
       coalesce(m.total, 0) - s.total AS difference,
       CASE WHEN coalesce(m.total, 0) = s.total THEN 'pass' ELSE 'warn' END AS status
FROM (SELECT metric, year, coalesce(sum(amount), 0) AS total FROM source GROUP BY ALL) AS s
LEFT JOIN (SELECT metric, year, coalesce(sum(amount), 0) AS total FROM mart GROUP BY ALL) AS m
  ON m.metric = s.metric AND m.year IS NOT DISTINCT FROM s.year
