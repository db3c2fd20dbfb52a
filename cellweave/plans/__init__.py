"""Query plan helpers shared by operators: size checks, skew joins, ordering and checkpointing."""
