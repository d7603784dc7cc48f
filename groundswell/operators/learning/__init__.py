"""Models fitted to the weekly time series and the similarity graph."""

# Spark estimators require an iteration limit. With this value, only the tolerance stops a fit.
UNBOUNDED_MAX_ITER = 2**31 - 1
