"""Scalar expression builders. Each returns a Spark SQL string, so a wide projection can be parsed in one call."""
