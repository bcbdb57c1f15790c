-- needs: stg_game_stats
SELECT rule, game_id, player_id, game_date, at_bats, hits, home_runs, innings_pitched, win, loss
FROM (
  SELECT *, unnest(['hits_within_at_bats', 'home_runs_within_hits', 'one_decision', 'innings_notation']) AS rule,
         unnest([hits > at_bats, home_runs > hits, win = 1 AND loss = 1,
                 right(CAST(innings_pitched AS VARCHAR), 1) NOT IN ('0', '1', '2')]) AS broken
  FROM stg_game_stats
) WHERE broken
