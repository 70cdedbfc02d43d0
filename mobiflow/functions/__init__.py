"""Column expressions: taxonomy, block group codes, visitor maps and planar geometry."""
