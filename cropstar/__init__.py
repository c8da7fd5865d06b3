"""Spark pipeline that loads municipal crop statistics extracts into a star schema and analyzes them."""
