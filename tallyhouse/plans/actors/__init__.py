"""Film credit jobs: the actor dimension, its SCD2 history, and the co-star network."""
