"""Double-precision vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dot products are unrolled up to this length so that they benefit from code generation.
# Higher-order functions are interpreted, but keep the expression small at any vector length.
_MAX_UNROLLED_LENGTH = 32


def dot(left: str, right: str, max_length: int) -> Column:
    """Return the dot product of equal-length arrays up to ``max_length``; null if either is null."""
    if max_length > _MAX_UNROLLED_LENGTH:
        products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    terms = [
        f"nvl(double(get({left}, {i})) * get({right}, {i}), 0D)"
        for i in range(max_length)
    ]
    both_not_null = F.col(left).isNotNull() & F.col(right).isNotNull()
    return F.when(both_not_null, F.expr(" + ".join(["0D", *terms])))


def norm(vector: str, max_length: int) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector, max_length))


def is_nonzero_vector(vector: str) -> Column:
    """Check that the vector has a nonzero element, so that cosine similarity is defined."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def add(left: Column | str, right: Column | str) -> Column:
    """Return the element-wise sum."""
    return F.zip_with(left, right, lambda x, y: x.cast("double") + y)


def subtract(left: Column | str, right: Column | str) -> Column:
    """Return the element-wise difference."""
    return F.zip_with(left, right, lambda x, y: x.cast("double") - y)


def max_vector_length(vector: str) -> Column:
    """Aggregate: return the maximum array size, or 0 if there are no rows."""
    return F.coalesce(F.max(F.size(vector)), F.lit(0))


def weighted_sum(vector: str, weight: str, length: int) -> Column:
    """Aggregate: return the element-wise weighted sum of the vectors."""
    sum_exprs = ", ".join(
        f"sum(double({vector}[{i}]) * {weight})" for i in range(length)
    )
    return F.expr(f"array({sum_exprs})").cast("array<double>")


def mean_vector(vector: str, length: int) -> Column:
    """Aggregate: return the element-wise mean of the vectors."""
    mean_exprs = ", ".join(f"avg({vector}[{i}])" for i in range(length))
    return F.expr(f"array({mean_exprs})").cast("array<double>")
