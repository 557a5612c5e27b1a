"""Table operators: typed conforming, defaults, id assignment, integrity checks,
distributed ranking and sequencing, hierarchy walks and approximate summaries."""
