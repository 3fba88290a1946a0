"""End-to-end jobs composed from functions, operators and sources."""
