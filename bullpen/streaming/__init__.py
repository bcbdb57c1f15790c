"""Structured Streaming jobs over arriving feed files.

* ``stage_game_lines`` - stage lines into a folder as they arrive (append).
* ``player_season_totals`` / ``pitched_season_totals`` - running season
  totals kept in the stream's state store and merged into a versioned table
  after every micro-batch.
* ``paid_seasons`` - contract lines beside the season's output, from two streams.

Progress lives in each query's checkpoint folder, so a restarted query
neither loses nor repeats lines.
"""

from bullpen.streaming.jobs import (
    paid_seasons,
    pitched_season_totals,
    pitcher_seasons,
    player_season_totals,
    read_feed_stream,
    read_game_stream,
    stage_game_lines,
)

__all__ = ["read_feed_stream", "read_game_stream", "stage_game_lines", "player_season_totals",
           "pitched_season_totals", "pitcher_seasons", "paid_seasons"]
