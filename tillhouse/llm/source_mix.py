"""Mix sources to target weights by entropy balancing, using only built-in Spark functions.

The sampling rates minimize relative entropy from a baseline of one copy per document, subject to each
source reaching its target word count (Hainmueller, 2012). They have the form
``min(max_copies, exp(tilt * size))``, with one dual variable ``tilt`` per source. Downsampling and
upsampling therefore mostly affect long documents, while short ones stay near one copy.

The sampling plan is a table with one row per source. A document's copy count depends on that row, its
size and a hash of its id, so applying a plan is deterministic and does not sort the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.sql import named, struct_of
from tillhouse.llm.documents import split_on_whitespace
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.ordering import with_position, with_running_totals
from tillhouse.operators.relations import skewed_join
from tillhouse.sources.scratch import materialize

# Relative tolerance for Newton's method. Rounding uses the exact target, so it absorbs the residual error.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100
# Number of priority bins per source during rounding, which bounds the window partition size.
_NUM_BINS = 1024
_ROUNDING_PASSES = 3

# Non-null equi-join key that sorts sources by code point, with nulls last.
_SOURCE_KEY = "coalesce(concat('0', CAST(source AS string)), '1')"
_WORD_COUNT = f"CAST(size({split_on_whitespace('row.text')}) AS bigint)"
_UNIFORM_DRAW = f"(shiftrightunsigned(xxhash64(coalesce(CAST(row.doc_id AS string), row.text)), 12) + 0.5D) / {1 << 52}D"
_IS_ROUNDING_FLIPPED = (
    "rate > floor(rate) AND exists(cuts, cut -> size <= cut.longest AND bin <= cut.bin)"
)
_DECISION_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def compute_mix_decisions(
    docs: DataFrame, *, weights: Sequence[float], share: float, max_copies: int
) -> DataFrame:
    """Compute how many copies of each document are needed for each source to reach its target word count.

    ``weights`` are assigned cyclically to the sources, sorted by code point with nulls last, and split a
    budget of ``share`` times the total word count. Targets are capped at ``max_copies`` times the source
    size, with the excess redistributed by weight. No document is sampled more than ``max_copies`` times.

    For each row, returns ``doc_id``, its ``size`` in words, ``source_size``, the source's ``target``, and
    the document's ``rate`` and ``copies``. Null texts and texts with no words get size 0 and one copy.
    Duplicate rows all count and get the same copy count; rows with a null id are sampled by text hash.
    Other columns are ignored, and empty input produces empty output.
    """
    doc_sizes_df = materialize(_compute_doc_sizes(docs))
    plan_df = _build_sampling_plan(doc_sizes_df, weights, share, max_copies)
    decisions_df = _with_copy_counts(
        skewed_join(doc_sizes_df, plan_df, ["source_key"], counts=plan_df), max_copies
    )
    return decisions_df.select("doc_id", *_DECISION_COLUMNS)


def mix_sources(
    docs: DataFrame, *, weights: Sequence[float], share: float, max_copies: int
) -> DataFrame:
    """Replicate rows per :func:`compute_mix_decisions`, adding or overwriting ``copy`` with a 1-based copy number."""
    with Workspace(docs.sparkSession) as workspace:
        plan_df = _build_sampling_plan(
            workspace.table(_compute_doc_sizes(docs)), weights, share, max_copies
        )
    joined_df = skewed_join(
        _key_by_source(docs), plan_df, ["source_key"], counts=plan_df
    )
    decisions_df = _with_copy_counts(
        joined_df.select("*", *named(size=_WORD_COUNT, draw=_UNIFORM_DRAW)), max_copies
    )
    exploded_df = decisions_df.select(
        "row", *named(copy=f"explode(slice(sequence(1, {max_copies}), 1, copies))")
    )
    return exploded_df.select(
        col("row").withField("copy", col("copy")).alias("row")
    ).select("row.*")


def _key_by_source(docs: DataFrame) -> DataFrame:
    return docs.select(*named(source_key=_SOURCE_KEY, row="struct(*)"))


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return _key_by_source(docs).select(
        "source_key", *named(doc_id="row.doc_id", size=_WORD_COUNT, draw=_UNIFORM_DRAW)
    )


def _build_sampling_plan(
    doc_sizes_df: DataFrame, weights: Sequence[float], share: float, max_copies: int
) -> DataFrame:
    """Compute each source's row ``count``, ``source_size``, ``target``, ``tilt`` and rounding cutoffs (``cuts``)."""
    if not weights or min(*weights, share) <= 0 or max_copies < 1:
        raise ValueError("weights, share and max_copies must be positive")
    with Workspace(doc_sizes_df.sparkSession) as workspace:
        histogram_df = workspace.table(
            doc_sizes_df.groupBy("source_key", "size").agg(*named(documents="count(*)"))
        )
        agg_cols = named(count="sum(documents)", source_size="sum(documents * size)")
        sources_df = _with_targets(
            workspace.table(histogram_df.groupBy("source_key").agg(*agg_cols)),
            weights,
            share,
            max_copies,
        )
        sources_df = _with_tilts(workspace, sources_df, histogram_df, max_copies)
        return materialize(
            _with_rounding_cutoffs(workspace, sources_df, doc_sizes_df, max_copies)
        )


def _with_targets(
    sources_df: DataFrame, weights: Sequence[float], share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: cap sources in order, redistributing the excess until one is under its cap."""
    weights_expr = f"array({', '.join(f'{float(weight)}D' for weight in weights)})"
    weighted_df = with_position(sources_df, ["source_key"]).select(
        *sources_df.columns,
        *named(
            weight=f"{weights_expr}[(position - 1) % {len(weights)}]",
            room=f"{max_copies} * source_size",
        ),
    )
    running_totals_df = with_running_totals(
        weighted_df,
        order_by=[F.expr("room / weight"), "source_key"],
        sums={"room": "room", "weight": "weight", "words": "source_size"},
    )
    words_per_weight_expr = f"max(try_divide({float(share)}D * words_overall - room_before, weight_overall - weight_before))"
    (words_per_weight,) = running_totals_df.selectExpr(words_per_weight_expr).first()
    return weighted_df.select(
        *sources_df.columns,
        *named(target=f"least(room, weight * {words_per_weight or 0.0}D)"),
    )


def _with_tilts(
    workspace: Workspace,
    sources_df: DataFrame,
    histogram_df: DataFrame,
    max_copies: int,
) -> DataFrame:
    """Solve the dual problem and add the ``gap`` to the target with all rates rounded down or up, whichever is closer.

    The gradient is the expected word count minus the target, and the Hessian is diagonal. Both are
    sums over the size histogram. Falls back to bisection when a Newton step leaves the bracket.
    """
    log_ratio = "coalesce(ln(try_divide(target, source_size)), 0D)"
    log_cap = f"ln({max_copies})"
    initial_tilt_expr = f"if(target >= {max_copies} * source_size, {log_cap}, {log_ratio} / greatest(source_size / count, 1))"
    state_df = sources_df.select(
        "*",
        *named(
            next_tilt=initial_tilt_expr, low=f"least({log_ratio}, 0D)", high=log_cap
        ),
    )
    state_df = workspace.table(state_df)

    def sum_as_decimal(expr: str) -> str:
        # Unlike floating-point sums, decimal sums do not depend on row order.
        return f"CAST(sum(CAST({expr} AS decimal(38, 10))) AS double)"

    agg_cols = named(
        words=sum_as_decimal("rate * documents * size"),
        hessian=sum_as_decimal(
            f"if(rate < {max_copies}, rate, 0) * documents * size * size"
        ),
        least_words="sum(floor(rate) * documents * size)",
        most_words="sum(ceil(rate) * documents * size)",
    )
    step_cols = named(
        gap="least(target - least_words, most_words - target)",
        starts_high="most_words - target < target - least_words",
        is_solved=f"abs(words - target) <= greatest({_TOLERANCE} * target, {_TOLERANCE})",
        low="if(words < target, tilt, low)",
        high="if(words > target, tilt, high)",
        newton="tilt - try_divide(words - target, hessian)",
    )
    next_tilt_expr = "if(is_solved, tilt, if(newton > low AND newton < high, newton, (low + high) / 2))"
    for _ in range(_MAX_ITERATIONS):
        current_df = state_df.select(
            *sources_df.columns, "low", "high", *named(tilt="next_tilt")
        )
        totals_df = (
            _with_sampling_rates(
                histogram_df.join(current_df, "source_key"), max_copies
            )
            .groupBy(*current_df.columns)
            .agg(*agg_cols)
        )
        state_df = workspace.table(
            totals_df.select(*sources_df.columns, "tilt", *step_cols).select(
                "*", *named(next_tilt=next_tilt_expr)
            )
        )
        if state_df.filter("NOT is_solved").isEmpty():
            return state_df.select(*sources_df.columns, "tilt", "gap", "starts_high")
    raise ArithmeticError(
        f"the sampling rates did not converge in {_MAX_ITERATIONS} iterations"
    )


def _with_rounding_cutoffs(
    workspace: Workspace,
    sources_df: DataFrame,
    doc_sizes_df: DataFrame,
    max_copies: int,
) -> DataFrame:
    """Add cutoffs that flip documents' rounding direction, in priority order, until the gap to the target is closed.

    A long document can end a pass early, so later passes continue with documents that still fit. The
    final pass may overshoot if that brings the total closer to the target.
    """
    state_df = sources_df.select(
        "*", *named(cuts="CAST(array() AS array<struct<longest: double, bin: bigint>>)")
    )
    for remaining_passes in reversed(range(_ROUNDING_PASSES)):
        max_size_expr, fits_gap_expr = (
            ("gap", "running <= gap")
            if remaining_passes
            else ("2 * gap", "running - words / 2 <= gap")
        )
        ranked_df = _with_priority_bins(
            skewed_join(doc_sizes_df, state_df, ["source_key"], counts=sources_df),
            max_copies,
        )
        eligible_df = ranked_df.filter(
            f"rate > floor(rate) AND size <= {max_size_expr} AND NOT ({_IS_ROUNDING_FLIPPED})"
        )
        bins_df = eligible_df.groupBy("source_key", "gap", "bin").agg(
            *named(words="sum(size)")
        )
        selected_bins_df = bins_df.select(
            "*",
            *named(running="sum(words) OVER (PARTITION BY source_key ORDER BY bin)"),
        ).filter(fits_gap_expr)
        cutoffs_df = selected_bins_df.groupBy("source_key").agg(
            *named(last_bin="max(bin)", added="max(running)")
        )
        cutoff_expr = struct_of(longest=max_size_expr, bin="coalesce(last_bin, -1)")
        updates = {
            "cuts": F.expr(f"array_append(cuts, {cutoff_expr})"),
            "gap": F.expr("gap - coalesce(added, 0)"),
        }
        state_df = workspace.table(
            state_df.join(cutoffs_df, "source_key", "left")
            .withColumns(updates)
            .select(*state_df.columns)
        )
    return state_df


def _with_sampling_rates(df: DataFrame, max_copies: int) -> DataFrame:
    return df.select(
        "*",
        *named(
            rate=f"if(tilt * size >= ln({max_copies}), {max_copies}, exp(tilt * size))"
        ),
    )


def _with_priority_bins(df: DataFrame, max_copies: int) -> DataFrame:
    """Add ``rate`` and its Pareto priority ``bin``. A rate's fractional part approximates its round-up probability."""
    down_expr = "draw * (1 - rate % 1)"
    up_expr = "(1 - draw) * (rate % 1)"
    priority_expr = (
        f"if(starts_high, {up_expr}, {down_expr}) / ({down_expr} + {up_expr})"
    )
    return _with_sampling_rates(df, max_copies).select(
        "*", *named(bin=f"floor({_NUM_BINS} * {priority_expr})")
    )


def _with_copy_counts(df: DataFrame, max_copies: int) -> DataFrame:
    copies_expr = f"CAST(if(starts_high = ({_IS_ROUNDING_FLIPPED}), floor(rate), ceil(rate)) AS int)"
    return _with_priority_bins(df, max_copies).select("*", *named(copies=copies_expr))
