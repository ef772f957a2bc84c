"""DataFrame -> DataFrame operators: indicators, labels, splits, pairs, metrics and models."""
