"""Data quality checks for the inputs, and cleaning of the warehouse feed."""
