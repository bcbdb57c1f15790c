WITH lines AS (
  SELECT row_number() OVER () AS line, * EXCLUDE (loaded_at) REPLACE (trim(game_id, ' ') AS game_id,
         trim(player_id, ' ') AS player_id, trim(opponent_team_id, ' ') AS opponent_team_id)
  FROM raw_game_stats
), records AS (
  SELECT DISTINCT trim(player_id, ' ') AS player_id, trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
         trim(position, ' ') AS position, loaded_at AS roster_loaded_at
  FROM raw_players
)
SELECT l.* EXCLUDE (line), r.full_name, r.position, r.roster_loaded_at
FROM lines AS l LEFT JOIN records AS r
  ON r.player_id = l.player_id AND CAST(r.roster_loaded_at AT TIME ZONE 'UTC' AS DATE) <= l.game_date
QUALIFY row_number() OVER (PARTITION BY l.line ORDER BY r.roster_loaded_at DESC NULLS LAST, r.full_name NULLS LAST,
                           r.position NULLS LAST) = 1
