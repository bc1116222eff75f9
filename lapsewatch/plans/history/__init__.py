"""Monthly score history, segment transitions, and projections based on those transitions."""
