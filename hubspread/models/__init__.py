"""Models that train on history before a cutoff date and score the hours from the cutoff onwards."""
