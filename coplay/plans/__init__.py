"""End-to-end jobs that take input DataFrames and an output folder, and connect operators to sinks."""
