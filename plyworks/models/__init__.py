"""Models of player behavior: predictions, playing styles and fair-play screening."""
