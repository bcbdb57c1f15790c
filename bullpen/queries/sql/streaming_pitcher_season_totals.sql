-- needs: stg_game_stats, stg_players
SELECT gs.player_id, CAST(year(gs.game_date) AS INTEGER) AS year,
       CAST(sum(gs.innings_pitched) AS DECIMAL(15,1)) AS season_innings,
       CAST(sum(gs.earned_runs) AS BIGINT) AS season_earned_runs,
       CAST(sum(gs.strikeouts_pitched) AS BIGINT) AS season_strikeouts,
       CAST(sum(CASE WHEN gs.innings_pitched >= 6 AND gs.earned_runs <= 3 THEN 1 ELSE 0 END) AS BIGINT) AS season_quality_starts,
       CASE WHEN sum(gs.innings_pitched) > 0
            THEN CAST(round(CAST(sum(gs.earned_runs) AS DOUBLE) * 9 / CAST(sum(gs.innings_pitched) AS DOUBLE)) AS BIGINT) END AS season_era
FROM stg_game_stats gs
JOIN stg_players p ON gs.player_id = p.player_id
WHERE p.position = 'Pitcher' AND gs.innings_pitched > 0 AND gs.game_date IS NOT NULL
GROUP BY 1, 2
