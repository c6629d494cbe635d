"""Training, tuning, saving, scoring and explaining MLlib classifiers on any table described by a spec."""
