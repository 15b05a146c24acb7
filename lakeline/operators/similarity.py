"""An exact edit-distance join that avoids all-pairs comparison within large blocks.

If two strings are within ``k`` edits and one is split into ``k + 1`` segments, at least one
segment appears unchanged, at nearly the same offset, in the other (Li, Deng, Wang and Feng,
"Pass-Join", 2011). With that segment removed, the remainders are again within ``k`` edits, so the
filter can be applied recursively.

Strings are first bucketed into cells by block and length. A cell that would need too many
comparisons is split into finer cells, one per segment, until every cell is small. A common first
name or company suffix therefore costs one more refinement level rather than a quadratic number of
comparisons, and no pair is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.functions.values import explode_rows
from lakeline.session import materialize

MAX_CELL_COMPARISONS = 10_000
MAX_BROADCAST_CELLS = 1_000_000


def edit_distance_join(
    left: DataFrame,
    right: DataFrame | None,
    max_distance: int,
    max_comparisons: int = MAX_CELL_COMPARISONS,
) -> DataFrame:
    """Return all pairs of left and right strings in the same block within ``max_distance`` edits.

    Both inputs hold distinct rows of ``block`` and ``text``. They are read several times, so
    materialise them if they are expensive to compute. If ``right`` is ``None``, ``left`` is
    self-joined and each pair is returned once, including each string paired with itself.

    Returns ``block``, ``left_text``, ``right_text`` and the Levenshtein ``distance``.
    """
    # A probe is a right string matched against left strings that are ``excess`` characters shorter.
    length_diffs = range(0 if right is None else -max_distance, max_distance + 1)
    targets = _initial_entries(left, [0], is_probe=False)
    probes = _initial_entries(
        left if right is None else right, length_diffs, is_probe=True
    )
    entries = targets.unionByName(probes)

    completed_levels = []
    while True:
        oversized_cells = materialize(
            _find_oversized_cells(entries, max_distance, max_comparisons)
        )
        num_oversized = oversized_cells.count()
        if num_oversized == 0:
            break
        if num_oversized <= MAX_BROADCAST_CELLS:
            oversized_cells = F.broadcast(oversized_cells)
        completed_levels.append(entries.join(oversized_cells, "cell", "left_anti"))
        entries = materialize(
            _refine_cells(
                entries.join(oversized_cells, "cell", "left_semi"), max_distance
            )
        )
    for level in completed_levels:
        entries = entries.unionByName(level)

    pairs = _side(entries.filter(~F.col("is_probe")), "left_text").join(
        _side(entries.filter("is_probe"), "right_text"), ["cell", "block"]
    )
    if right is None:
        is_shorter = F.length("left_text") < F.length("right_text")
        pairs = pairs.filter(is_shorter | (F.col("left_text") <= F.col("right_text")))
    distance = F.levenshtein("left_text", "right_text", max_distance).alias("distance")
    scored = pairs.select("block", "left_text", "right_text", distance)
    return scored.filter(F.col("distance") >= 0).distinct()


def _side(entries: DataFrame, text_alias: str) -> DataFrame:
    return entries.select("cell", "block", F.col("text").alias(text_alias))


def _initial_entries(texts: DataFrame, length_diffs, is_probe: bool) -> DataFrame:
    """Assign strings to their initial cells. ``rest`` holds the part not yet matched."""
    length_diff = F.explode(F.array(*map(F.lit, length_diffs))).alias("excess")
    return texts.select("block", "text", length_diff).withColumns(
        {
            "is_probe": F.lit(is_probe),
            "rest": F.col("text"),
            "cell": F.xxhash64("block", F.length("text") - F.col("excess")),
        }
    )


def _find_oversized_cells(
    entries: DataFrame, max_distance: int, max_comparisons: int
) -> DataFrame:
    """Return the cells with more than ``max_comparisons`` candidate pairs.

    Cells are skipped if their unmatched remainders are so short that all pairs are already close.
    """
    num_probes = F.count_if("is_probe")
    num_targets = F.count_if(~F.col("is_probe"))
    return (
        entries.filter(F.length("rest") - F.col("excess") > max_distance)
        .groupBy("cell")
        .agg((num_probes.cast("double") * num_targets).alias("comparisons"))
        .filter(F.col("comparisons") > max_comparisons)
        .select("cell")
    )


def _refine_cells(entries: DataFrame, max_distance: int) -> DataFrame:
    """Reassign each target to one cell per segment, and each probe to one per candidate offset."""
    num_segments = max_distance + 1
    segment_shifts = [
        {"segment": F.lit(segment), "shift": F.lit(shift)}
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    ]
    segment, shift, remainder, length_diff = map(
        F.col, ("segment", "shift", "rest", "excess")
    )
    target_length = F.length(remainder) - length_diff
    start = F.floor(segment * target_length / num_segments).cast("int") + shift
    end = F.floor((segment + 1) * target_length / num_segments).cast("int") + shift
    # Segment i only needs to be probed with at most i edits before it and the rest after it.
    is_valid_shift = F.when(
        F.col("is_probe"), F.abs(length_diff - shift) <= max_distance - segment
    ).otherwise(shift == 0)
    return (
        entries.select("*", explode_rows(segment_shifts))
        .filter(is_valid_shift & (start >= 0) & (end <= F.length(remainder)))
        .withColumns(
            {
                "cell": F.xxhash64(
                    "cell", segment, F.substr(remainder, start + 1, end - start)
                ),
                "rest": F.concat(
                    F.left(remainder, start), F.substr(remainder, end + 1)
                ),
            }
        )
        .select(*entries.columns)
    )
