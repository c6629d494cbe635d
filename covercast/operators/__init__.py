"""Generic DataFrame operators for cleaning, profiling, splitting, encoding and evaluating predictions."""
