"""Readers that load the input tables and normalize them to the schemas the operators expect."""
