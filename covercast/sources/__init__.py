"""CSV readers and helpers for persisting tables and intermediate results to shared storage."""
