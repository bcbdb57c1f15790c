"""Column helpers: rounding, safe division, means and the derived statistics."""

from bullpen.functions.numeric import mean, rint, safe_div
from bullpen.functions import columns

__all__ = ["mean", "rint", "safe_div", "columns"]
