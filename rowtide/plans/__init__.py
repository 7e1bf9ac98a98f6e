"""End-to-end runs that orchestrate sources, operators, sinks and the state store."""
