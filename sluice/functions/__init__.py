"""Column-level functions: projections, day arithmetic and type mapping."""
