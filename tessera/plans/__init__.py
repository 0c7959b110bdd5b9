"""Jobs composed from the operators: the star-schema build, profiling, data
quality checks, analytics, incremental loads and models."""
