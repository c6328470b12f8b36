"""DataFrame -> DataFrame operators of the fraud engine."""
