"""Join strategies for pairing a user's ratings with other users' in one row of a matrix product.

``walked`` joins the row to all raters of a movie. Hot movies use ``looked_up`` instead, which joins
only the raters in a small group relevant to the row, such as the raters of another movie. Each
entry's ``role`` tells the row kernel how to use it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tastekin.kernels.rows import EntryRole
from tastekin.scaling.skew import attach, union_all


class Meetings(NamedTuple):
    """Two factors of a product whose join key also includes the movie (``via``) and ``role``."""

    left: DataFrame
    right: DataFrame

    @classmethod
    def walked(
        cls, query_cells: DataFrame, rater_cells: DataFrame, role: EntryRole
    ) -> "Meetings":
        """Pair each query cell with all raters of its movie. Both inputs are user factors."""
        return cls(
            *(
                _to_role_cells(factor, "key", role)
                for factor in (query_cells, rater_cells)
            )
        )

    @classmethod
    def looked_up(
        cls,
        query_cells: DataFrame,
        rater_cells: DataFrame,
        groups: DataFrame,
        members: DataFrame,
        role: EntryRole,
    ) -> "Meetings":
        """Like ``walked``, but restricted to raters in one of the query user's groups.

        ``groups`` and ``members`` both have a user ``id``, a group ``key`` and an upper bound on
        the group size (``degree``). Lookups are deduplicated across users by group and movie.
        """
        left = groups.select("id", "key", "degree").join(
            _key_by_movie(query_cells), "id"
        )
        lookup_keys = left.select("key", "via").distinct()
        member_lookups = attach(
            members.select("id", "key", "degree"), lookup_keys, "key", "inner"
        )
        right = member_lookups.join(_key_by_movie(rater_cells), ["id", "via"])
        return cls(
            _to_role_cells(left, "via", role), _to_role_cells(right, "via", role)
        )

    @classmethod
    def all_of(cls, factor_pairs: Sequence["Meetings"]) -> "Meetings":
        return cls(*map(union_all, zip(*factor_pairs)))


def _key_by_movie(factor: DataFrame) -> DataFrame:
    return factor.selectExpr("id", "key AS via", "value")


def _to_role_cells(factor: DataFrame, movie_col: str, role: EntryRole) -> DataFrame:
    return factor.selectExpr(
        "id", "key", "value", "degree", f"{movie_col} AS via", f"{role:d}Y AS role"
    )
