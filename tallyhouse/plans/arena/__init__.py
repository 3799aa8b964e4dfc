"""Online arena matches: bucketed ingest, the star join, rankings and player models."""
