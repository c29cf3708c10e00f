"""Table-level operators: assignment, center updates, costs, statistics,
ranking, sampling, model fitting and rating-feed cleaning."""
