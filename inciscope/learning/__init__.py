"""Models. All are trained deterministically using aggregations in a fixed number of passes."""
