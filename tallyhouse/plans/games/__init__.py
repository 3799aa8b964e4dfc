"""Ball games: a deduplicated fact table of player game stats and the dimensions built from it."""
