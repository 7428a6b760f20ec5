"""Build an SCD Type 2 version history from repeated observations of a record.

A key's observations may span several slices of the sort order. Each slice numbers its own *runs* of equal
values, and a small table of boundary adjustments then merges runs across slices. For one key::

    observed:  A A B | B B | B C C
    run:       1 1 2 | 0 0 | 0 1 1      run 0 continues from the previous slice
    version:   1 1 2 | 2 2 | 2 3 3      run number plus the versions started in earlier slices
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.neighbours import sliced_neighbours
from vitrine.operators.slices import IS_BOUNDARY, SLICE, SORT_KEY
from vitrine.session import materialize


def build_version_history(
    df: DataFrame, key: str, observed_at: str, tie_break: str, tracked: Sequence[str]
) -> DataFrame:
    """Return one row per run of consecutive observations of a non-null ``key`` with unchanged ``tracked`` columns.

    The output has the key, a 1-based ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` (null for
    the current version) and the number of ``observations``. Versions are computed per slice of the sort order,
    and the few at slice boundaries are then reconciled, so a hot key is spread over many tasks.
    """
    observations = df.select(key, observed_at, tie_break, *tracked)
    runs = materialize(
        _runs_per_slice(observations, key, observed_at, tie_break, tracked)
    )
    slice_window = f"PARTITION BY {key}, {SLICE} ORDER BY run"
    versions = runs.where("run > 0").selectExpr(
        "*",
        f"lead(valid_from) OVER ({slice_window}) AS valid_to",
        f"lead(run) OVER ({slice_window}) IS NULL AS is_last",
    )
    # Safe to broadcast: there are at most two adjustment rows per boundary, and the boundary count is capped.
    return versions.join(
        F.broadcast(_slice_boundary_adjustments(runs, key)), [key, SLICE], "left"
    ).selectExpr(
        key,
        "CAST(run + coalesce(earlier_versions, 0) AS INT) AS version_no",
        *tracked,
        "valid_from",
        "IF(is_last, next_valid_from, valid_to) AS valid_to",
        "observations + IF(is_last, coalesce(later_observations, 0), 0) AS observations",
    )


def _runs_per_slice(
    df: DataFrame, key: str, observed_at: str, tie_break: str, tracked: Sequence[str]
) -> DataFrame:
    """Number each key's runs from 1 within each slice. Run 0 continues a version from the previous slice."""
    is_unchanged = " AND ".join(
        ["previous IS NOT NULL", *(f"{name} <=> previous.{name}" for name in tracked)]
    )
    running_window = (
        f"PARTITION BY {key}, {SLICE} ORDER BY {SORT_KEY} ROWS UNBOUNDED PRECEDING"
    )
    numbered = sliced_neighbours(
        df, "previous", [observed_at, tie_break], [key]
    ).selectExpr(
        "*",
        f"count_if(NOT ({is_unchanged})) OVER ({running_window}) AS run",
        f"{IS_BOUNDARY} OR (previous IS NOT NULL AND count(*) OVER ({running_window}) = 1) AS touches_cut",
    )
    return numbered.groupBy(key, SLICE, "run", *tracked).agg(
        F.expr(f"min({observed_at}) AS valid_from"),
        F.expr("count(*) AS observations"),
        F.expr("bool_or(touches_cut) AS touches_cut"),
    )


def _slice_boundary_adjustments(runs: DataFrame, key: str) -> DataFrame:
    """Compute the per-slice version offset, extra observations and next ``valid_from`` for keys that span slices."""
    slice_stats = runs.groupBy(key, SLICE).agg(
        F.expr("max(run) AS opened"),
        F.expr("sum(IF(run = 0, observations, 0)) AS continued"),
        F.expr("min(IF(run > 0, valid_from, NULL)) AS first_valid_from"),
        F.expr("bool_or(touches_cut) AS touches_cut"),
    )
    key_window = f"PARTITION BY {key} ORDER BY {SLICE}"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        slice_stats.where("touches_cut")
        .selectExpr(
            "*",
            f"coalesce(sum(opened) OVER ({key_window} {preceding_frame}), 0) AS earlier_versions",
        )
        .selectExpr(
            "*",
            f"sum(continued) OVER (PARTITION BY {key}, earlier_versions) AS continuation",
        )
        .selectExpr(
            key,
            SLICE,
            "earlier_versions",
            f"lead(continuation) OVER ({key_window}) AS later_observations",
            f"min(first_valid_from) OVER ({key_window} DESC {preceding_frame}) AS next_valid_from",
        )
    )
