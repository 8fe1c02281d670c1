"""Plan-construction helpers shared by the operators.

They express recurring shapes (two-level distinct counts, display spellings
of case-blind keys, distributed global ranks, exact quantiles, kernel
densities) as DataFrame plans that partition and aggregate map-side.
"""
