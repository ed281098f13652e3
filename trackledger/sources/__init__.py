"""Data sources and sinks: exports, the landing folder, the warehouse and scratch space."""
