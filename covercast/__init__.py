"""Binary classification on large tables, applied to predicting whether a health benefit is covered."""

from covercast.spec import TableSpec

__all__ = ["TableSpec"]
__version__ = "0.1.0"
