"""Finished analyses, one module per survey, plus jobs over a folder of tables."""
