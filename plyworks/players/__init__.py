"""Player analytics: results, rating progression and the opponent graph."""
