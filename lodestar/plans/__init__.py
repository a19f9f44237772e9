"""Load jobs: single runs, catch-up replays and the scheduled form with its gate."""
