"""Reports and dashboard datasets built from labelled scores, and dry runs of the labelling rules."""
