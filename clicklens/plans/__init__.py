"""Jobs and reports built from the operators; each reads a folder of tables."""
