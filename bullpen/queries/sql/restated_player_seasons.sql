WITH lines AS (
  SELECT trim(player_id, ' ') AS player_id, CAST(year(game_date) AS INTEGER) AS year,
         hits, home_runs, innings_pitched, earned_runs, win, loaded_at <= TIMESTAMPTZ '2023-11-01 00:00:00+00' AS early
  FROM raw_game_stats
  WHERE loaded_at <= TIMESTAMPTZ '2024-11-01 00:00:00+00' AND player_id IS NOT NULL AND game_date IS NOT NULL
), sums AS (
  SELECT player_id, year, count(*) FILTER (NOT early) AS late_lines,
         CAST(sum(hits) FILTER (early) AS BIGINT) AS hits_before, CAST(sum(hits) AS BIGINT) AS hits_after,
         CAST(sum(home_runs) FILTER (early) AS BIGINT) AS home_runs_before,
         CAST(sum(home_runs) AS BIGINT) AS home_runs_after,
         sum(innings_pitched) FILTER (early) AS innings_pitched_before, sum(innings_pitched) AS innings_pitched_after,
         CAST(sum(earned_runs) FILTER (early) AS BIGINT) AS earned_runs_before,
         CAST(sum(earned_runs) AS BIGINT) AS earned_runs_after,
         CAST(sum(win) FILTER (early) AS BIGINT) AS wins_before, CAST(sum(win) AS BIGINT) AS wins_after
  FROM lines GROUP BY ALL HAVING bool_or(early) AND NOT bool_and(early)
)
SELECT *,
       CASE WHEN innings_pitched_before > 0
            THEN CAST(round(earned_runs_before * 9 / CAST(innings_pitched_before AS DOUBLE)) AS BIGINT) END AS era_before,
       CASE WHEN innings_pitched_after > 0
            THEN CAST(round(earned_runs_after * 9 / CAST(innings_pitched_after AS DOUBLE)) AS BIGINT) END AS era_after
FROM sums
