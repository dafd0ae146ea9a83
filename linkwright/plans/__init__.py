"""Jobs and the query plans built on them, one module per data domain."""
