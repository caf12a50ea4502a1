"""Column expressions shared by the operators."""

from marquee.functions.ranking import first_by_order, top_n
from marquee.functions.vectors import as_double_array, cosine, dot, is_zero_vector, norm, scale

__all__ = ["as_double_array", "cosine", "dot", "first_by_order", "is_zero_vector", "norm",
           "scale", "top_n"]
