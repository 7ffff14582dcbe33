"""Models trained on fleet data. Results are reproducible: none depends on row order or partitioning."""
