"""Models that are trained on a corpus and used to score its documents."""
