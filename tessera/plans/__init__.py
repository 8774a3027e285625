"""Jobs of the library, one module per domain, built from the operators and sources."""
