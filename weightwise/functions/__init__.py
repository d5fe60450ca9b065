"""Column expression builders: recodes, bins, ratios and distribution helpers."""
