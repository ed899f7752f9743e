"""Reusable distributed operators: ranking, listing matches, exact quantiles, sketches, graph
algorithms, committed merges and lineage cuts."""
