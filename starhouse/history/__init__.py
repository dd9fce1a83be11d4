"""Change history analysis for customers and suppliers."""
