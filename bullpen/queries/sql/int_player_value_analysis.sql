-- needs: stg_game_stats, stg_players, stg_salaries
-- Season rows carry their peers' means by window; salaries come last and may repeat a season row.
WITH summed AS (
  SELECT r.player_id, r.full_name, r.position, CAST(year(l.game_date) AS INTEGER) AS year,
         CAST(sum(l.at_bats) AS BIGINT) AS total_at_bats, CAST(sum(l.hits) AS BIGINT) AS total_hits,
         CAST(sum(l.home_runs) AS BIGINT) AS total_home_runs, CAST(sum(l.rbi) AS BIGINT) AS total_rbi,
         CAST(sum(l.stolen_bases) AS BIGINT) AS total_stolen_bases, CAST(sum(l.walks) AS BIGINT) AS total_walks,
         CAST(sum(l.strikeouts) AS BIGINT) AS total_strikeouts, sum(l.innings_pitched) AS total_innings_pitched,
         CAST(sum(l.earned_runs) AS BIGINT) AS total_earned_runs,
         CAST(sum(l.strikeouts_pitched) AS BIGINT) AS total_strikeouts_pitched,
         CAST(sum(l.win) AS BIGINT) AS total_wins, CAST(sum(l.loss) AS BIGINT) AS total_losses,
         CAST(sum(l.save) AS BIGINT) AS total_saves
  FROM stg_players AS r JOIN stg_game_stats AS l ON l.player_id = r.player_id
  GROUP BY 1, 2, 3, 4
), rated AS (
  SELECT *, position IS NOT NULL AND year IS NOT NULL AS has_peers,
         CASE WHEN total_at_bats > 0
              THEN CAST(round(CAST(total_hits AS DOUBLE) / total_at_bats) AS BIGINT) END AS batting_average,
         CASE WHEN total_innings_pitched > 0
              THEN CAST(round(9 * CAST(total_earned_runs AS DOUBLE) / CAST(total_innings_pitched AS DOUBLE)) AS BIGINT)
         END AS era
  FROM summed
), compared AS (
  SELECT *,
         CASE WHEN has_peers THEN avg(batting_average) OVER peers END AS league_avg_batting,
         CASE WHEN has_peers THEN avg(era) OVER peers END AS league_avg_era,
         CASE WHEN has_peers THEN avg(total_home_runs) OVER peers END AS league_avg_home_runs,
         CASE WHEN has_peers THEN avg(total_rbi) OVER peers END AS league_avg_rbi,
         CASE WHEN has_peers THEN avg(total_stolen_bases) OVER peers END AS league_avg_stolen_bases,
         CASE WHEN has_peers THEN avg(total_wins) OVER peers END AS league_avg_wins,
         CASE WHEN has_peers THEN avg(total_saves) OVER peers END AS league_avg_saves,
         CAST(CASE WHEN position = 'Pitcher'
                   THEN round(3 * total_wins + 2 * total_saves + 0.1 * total_strikeouts_pitched - 2 * total_earned_runs)
                   ELSE 4 * total_home_runs + 3 * total_rbi + 2 * total_stolen_bases + total_hits
              END AS BIGINT) AS value_score,
         CASE WHEN position = 'Pitcher' THEN total_wins WHEN position IS NOT NULL THEN total_home_runs END AS main_figure
  FROM rated
  WINDOW peers AS (PARTITION BY position, year)
)
SELECT c.player_id, full_name, position, c.year, total_at_bats, total_hits, total_home_runs, total_rbi,
       total_stolen_bases, total_walks, total_strikeouts, total_innings_pitched, total_earned_runs,
       total_strikeouts_pitched, total_wins, total_losses, total_saves, batting_average, era,
       pay.salary, pay.salary_millions, league_avg_batting, league_avg_era, league_avg_home_runs, league_avg_rbi,
       league_avg_stolen_bases, league_avg_wins, league_avg_saves,
       CAST(round((batting_average - league_avg_batting) / (100 * league_avg_batting + 1)) AS BIGINT)
         AS batting_avg_vs_league_pct,
       CAST(round((league_avg_era - era) / (100 * league_avg_era + 1)) AS BIGINT) AS era_vs_league_pct,
       CASE WHEN main_figure > 0 THEN CAST(round(CAST(pay.salary AS DOUBLE) / (main_figure + 1)) AS BIGINT) END
         AS cost_per_primary_stat,
       value_score,
       CASE WHEN pay.salary_millions > 0
            THEN CAST(round(value_score / CAST(pay.salary_millions AS DOUBLE)) AS BIGINT) END AS value_efficiency
FROM compared AS c LEFT JOIN stg_salaries AS pay ON pay.player_id = c.player_id AND pay.year = c.year
ORDER BY c.year DESC NULLS FIRST, value_efficiency DESC NULLS FIRST
