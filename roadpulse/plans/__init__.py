"""End-to-end jobs: each reads its tables from a folder, runs the operators,
writes the folders a downstream reader expects, and returns its result as a
DataFrame."""
