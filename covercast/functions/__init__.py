"""Column expressions built from native Spark functions. Nothing here triggers a Spark job."""
