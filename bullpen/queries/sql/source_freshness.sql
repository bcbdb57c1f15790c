-- needs:
SELECT source, CAST(max_loaded_at AS TIMESTAMP) AS max_loaded_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT source, max_loaded_at,
         (epoch(TIMESTAMPTZ '2025-09-01 00:00:00+00') - epoch(max_loaded_at)) / 3600.0 AS age_hours
  FROM (
SELECT 'raw_players' AS source, max(loaded_at) AS max_loaded_at FROM raw_players
UNION ALL
SELECT 'raw_teams' AS source, max(loaded_at) AS max_loaded_at FROM raw_teams
UNION ALL
SELECT 'raw_salaries' AS source, max(loaded_at) AS max_loaded_at FROM raw_salaries
UNION ALL
SELECT 'raw_game_stats' AS source, max(loaded_at) AS max_loaded_at FROM raw_game_stats
  ) n
) a
