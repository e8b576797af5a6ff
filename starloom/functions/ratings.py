"""Filter predicates for the ratings table.

Stored ratings are typed but not validated, so each operator applies the filters it needs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS, MAX_STARS = 1, 5
STAR_VALUES = range(MIN_STARS, MAX_STARS + 1)
MIN_LIKE_STARS = 4

# Valid timestamp range in epoch seconds. Excludes zero, negative and millisecond timestamps.
FIRST_SECOND, LAST_SECOND = 1, 4_000_000_000

# Ratings whose timestamp is divisible by this value form the fixed validation set.
HOLDOUT_MODULUS = 5


def has_ids() -> Column:
    """Check that the user and movie ids are non-null, which marks the movie as seen by the user."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def is_complete() -> Column:
    """Check that both ids and the rating are non-null, the minimum required for model training."""
    return has_ids() & F.col("rating").isNotNull()


def is_rating_in_range() -> Column:
    """Check that the rating is between one and five stars."""
    return F.col("rating").between(MIN_STARS, MAX_STARS)


def has_valid_timestamp() -> Column:
    """Check that the rating timestamp is within the valid range."""
    return F.col("rated_at").between(FIRST_SECOND, LAST_SECOND)


def is_valid() -> Column:
    """Check that the row has both ids and an in-range rating."""
    return has_ids() & is_rating_in_range()


def is_valid_with_timestamp() -> Column:
    """Check that the row is valid and has a valid timestamp."""
    return is_valid() & has_valid_timestamp()


def is_like() -> Column:
    """Check that the row has both ids and a rating of four or five stars."""
    return has_ids() & F.col("rating").between(MIN_LIKE_STARS, MAX_STARS)


def is_held_out() -> Column:
    """Check that the row belongs to the fixed validation set.

    Never null: rows without a timestamp belong to the training set. The predicate depends only on
    the row, so all jobs use the same split without persisting it.
    """
    return (F.col("rated_at") % HOLDOUT_MODULUS).eqNullSafe(0)
