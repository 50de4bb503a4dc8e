"""Column expressions for parsing raw text, binning values and exactly rounded statistics."""
