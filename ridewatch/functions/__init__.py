"""Column expressions: strict line parsing, trip durations, window keys and tuple text."""
