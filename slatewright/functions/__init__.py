"""Column-level helper functions. All of them compile to built-in Spark expressions."""
