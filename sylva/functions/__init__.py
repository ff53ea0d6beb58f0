"""Column-level helpers: wire-format parsing, seeded hashing, number rendering."""
