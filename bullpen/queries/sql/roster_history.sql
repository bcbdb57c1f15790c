-- A version begins where the player's previous load lacks the record, and ends at the first later load that lacks it.
WITH records AS (
  SELECT DISTINCT trim(player_id, ' ') AS player_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
         trim(position, ' ') AS position, birth_date, height, weight, trim(throws, ' ') AS throws, trim(bats, ' ') AS bats,
         loaded_at
  FROM raw_players
), loads AS (
  SELECT player_id, loaded_at, lag(loaded_at) OVER w AS before
  FROM (SELECT DISTINCT player_id, loaded_at FROM records) WINDOW w AS (PARTITION BY player_id ORDER BY loaded_at)
), held AS (
  SELECT r.*, l.before, row(first_name, last_name, position, birth_date, height, weight, throws, bats) AS record
  FROM records AS r JOIN loads AS l USING (player_id, loaded_at)
)
SELECT player_id, first_name, last_name, position, birth_date, height, weight, throws, bats, loaded_at AS valid_from,
       (SELECT min(l.loaded_at) FROM loads AS l
        WHERE l.player_id = h.player_id AND l.loaded_at > h.loaded_at
          AND NOT EXISTS (SELECT 1 FROM held AS o WHERE o.player_id = l.player_id AND o.loaded_at = l.loaded_at
                                                    AND o.record IS NOT DISTINCT FROM h.record)) AS valid_to
FROM held AS h
WHERE NOT EXISTS (SELECT 1 FROM held AS o WHERE o.player_id = h.player_id AND o.loaded_at = h.before
                                            AND o.record IS NOT DISTINCT FROM h.record)
