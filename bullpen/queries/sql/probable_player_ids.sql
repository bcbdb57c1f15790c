-- needs: stg_players, stg_salaries, stg_game_stats
WITH named AS (
  SELECT player_id, count(*) FILTER (source = 'contract') AS contract_lines, count(*) FILTER (source = 'game') AS game_lines
  FROM (SELECT player_id, 'contract' AS source FROM stg_salaries UNION ALL SELECT player_id, 'game' FROM stg_game_stats)
  WHERE player_id IS NOT NULL GROUP BY player_id
), roster AS (SELECT DISTINCT player_id AS probable_player_id FROM stg_players)
SELECT n.player_id, r.probable_player_id, n.contract_lines, n.game_lines
FROM named AS n JOIN roster AS r ON levenshtein(n.player_id, r.probable_player_id) = 1
WHERE n.player_id NOT IN (SELECT probable_player_id FROM roster)
