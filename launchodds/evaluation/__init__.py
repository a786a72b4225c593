"""Model evaluation: exact metrics and curves from scores, and comparisons across training runs."""
