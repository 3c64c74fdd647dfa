"""Repeatable hold-outs and grouped folds.

Splits are decided by a seeded hash of the row's content, never by input position, so the same
rows get the same roles on every run and under any partitioning. Exact split sizes come from
global positions in hash order (see :mod:`costlens.operators.ordering`), not from a sort into
one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.ordering import positions
from costlens.spec import DEFAULT_SEED, DEFAULT_TEST_SHARE

# Copies of one row beyond this count are expanded in two steps so no task emits them all.
EXPAND_CHUNK = 1 << 16
# Hashes are counted by their highest 12 bits, which keep their order.
HASH_BIN_SHIFT = 52


def seeded_hash(cols: Sequence[str], seed: int = DEFAULT_SEED):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def expand_copies(df: DataFrame, count_col: str, index_col: str = "_copy", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per copy: rows with ``count_col = c`` become c rows numbered 0..c-1.

    Heavily repeated rows are first split into chunks of ``chunk`` copies and spread over tasks,
    then each chunk is expanded, so a row repeated a billion times does not land in one task.
    """
    c = F.col(count_col)
    small = df.where(c <= chunk).withColumn(index_col, F.explode(F.sequence(F.lit(0).cast("bigint"), c - 1)))
    big = (
        df.where(c > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((c - 1) / F.lit(chunk)).cast("bigint"))))
        .repartition("_chunk")
        .withColumn(
            index_col,
            F.explode(
                F.sequence(F.col("_chunk") * chunk, F.least(c, (F.col("_chunk") + 1) * chunk) - 1)
            ),
        )
        .drop("_chunk")
    )
    return small.unionByName(big)


def _hash_cut(df: DataFrame, cols: Sequence[str], share: float, seed: int):
    """Where the first ceil(share * n) rows end in the order of their seeded hash.

    Returns the condition on a row whose hash lies in an earlier bin, the condition on one in the bin
    with the cut (None when the cut falls between bins) and the number of rows to take from that bin.
    """
    bin_of = F.shiftright(seeded_hash(cols, seed), HASH_BIN_SHIFT)
    counts = sorted((r["bin"], r["count"]) for r in df.groupBy(bin_of.alias("bin")).count().collect())  # at most 4,096 bins
    left = math.ceil(sum(n for _, n in counts) * float(share))
    for position, n in counts:
        if left < n:
            return bin_of < position, bin_of == position if left else None, left
        left -= n
    return F.lit(True), None, 0


def random_split(df: DataFrame, cols: Sequence[str], share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows of ``df`` (projected to ``cols``) with ``role`` test for exactly ceil(share * n) of them.

    Rows are ordered by a seeded hash of ``cols`` (then by the columns themselves); the first
    ceil(share * n) positions are test. Only the rows whose hash lies near the cut are sorted; all
    others get their role from their hash alone. Copies of a row share a hash and split exactly by
    position, so the count is exact even with repeated rows.
    """
    cols = list(cols)
    rows = df.select(*cols)
    before, near, left = _hash_cut(rows, cols, share, seed)
    role = lambda test: F.when(test, F.lit("test")).otherwise(F.lit("train")).alias("role")
    if near is None:
        return rows.select(*cols, role(before))
    copies = expand_copies(positions(rows.where(near).withColumn("_h", seeded_hash(cols, seed)), [], ["_h", *cols]), "_cnt")
    return rows.where(~near).select(*cols, role(before)).unionByName(copies.select(*cols, role(F.col("_start") + F.col("_copy") < left)))


def split_flag(df: DataFrame, share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED, cols: Sequence[str] | None = None) -> DataFrame:
    """All columns of ``df`` plus ``is_test``: an exact ceil(share * n) hold-out of the rows.

    Like :func:`random_split` but keeps every column: rows are identified by all their columns.
    """
    cols = list(cols or df.columns)
    split = random_split(df, cols, share, seed)
    return split.withColumn("is_test", F.col("role") == "test").drop("role")


def group_split(df: DataFrame, group_col: str, share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED) -> DataFrame:
    """All rows of exactly ceil(share * g) of the g distinct groups are test (``role``)."""
    groups = df.select(group_col).where(F.col(group_col).isNotNull()).distinct()
    before, near, left = _hash_cut(groups, [group_col], share, seed)
    test = F.col(group_col).isNotNull() & before
    if near is not None:
        pos = positions(groups.where(near).withColumn("_h", seeded_hash([group_col], seed)), [], ["_h", group_col])
        # The groups of one bin of hashes, a small part of all groups.
        df = df.join(F.broadcast(pos.where(F.col("_start") < left).select(group_col, F.lit(True).alias("_test"))), group_col, "left")
        test = test | F.col("_test")
    return df.withColumn("role", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_test")


def leave_one_group_out(df: DataFrame, group_col: str, fold_col: str = "held_out") -> DataFrame:
    """One copy of every row per distinct group value, with role test where the row is in it.

    The fold list is the table's distinct group values (one short array attached to each row);
    the output size is rows x groups by definition.
    """
    folds = df.select(group_col).where(F.col(group_col).isNotNull()).distinct().agg(
        F.sort_array(F.collect_list(group_col)).alias("_folds")
    )
    attached = df.crossJoin(F.broadcast(folds))
    out = attached.select("*", F.explode("_folds").alias(fold_col)).drop("_folds")
    return out.withColumn("role", F.when(F.col(group_col) == F.col(fold_col), F.lit("test")).otherwise(F.lit("train")))


def capped_sample(df: DataFrame, cols: Sequence[str], cap: int = 5000, seed: int = DEFAULT_SEED) -> DataFrame:
    """min(cap, n) rows without replacement, the first in seeded-hash order.

    A top-``cap`` sort: each task keeps at most ``cap`` rows, so the cost is bounded by the cap.
    """
    cols = list(cols)
    hashed = df.withColumn("_h", seeded_hash(cols, seed))
    return hashed.orderBy("_h", *cols).limit(cap).drop("_h")


# ---------------------------------------------------------------- grouped k-fold


def _greedy_pieces(sizes: list[tuple[int, int]], k: int):
    """Greedy fold assignment over size classes, in closed form.

    ``sizes`` lists (group size s, number of groups m) in descending s. Groups go, largest
    first, to the fold with the fewest rows so far (lowest fold on ties). Within a class all
    increments are equal, so the t-th group a fold f receives arrives at key
    (load_f + t*s, f); the class's groups take the m smallest keys in order. Writing
    load_f = s*b_f + r_f, keys sort by level u = b_f + t, then (r_f, f); the folds present at a
    level change only at the k values b_f, so the sequence is at most k periodic pieces.

    Returns rows (s, piece_start_j, piece_end_j, folds of the piece in order) and is linear in
    the number of classes times k; no per-group work happens here.
    """
    loads = [0] * k
    pieces = []
    for s, m in sizes:
        b = [load // s for load in loads]
        r = [load % s for load in loads]
        levels = sorted(set(b))
        j = 0
        gained = [0] * k
        for li, level in enumerate(levels):
            present = sorted((f for f in range(k) if b[f] <= level), key=lambda f: (r[f], f))
            next_level = levels[li + 1] if li + 1 < len(levels) else None
            span = (next_level - level) * len(present) if next_level is not None else m - j
            take = min(span, m - j)
            if take <= 0:
                break
            pieces.append((s, j, j + take, present))
            full, rest = divmod(take, len(present))
            for idx, f in enumerate(present):
                gained[f] += full + (1 if idx < rest else 0)
            j += take
            if j >= m:
                break
        for f in range(k):
            loads[f] += gained[f] * s
    return pieces


def group_kfold(df: DataFrame, group_col: str, n_splits: int = 6, fold_col: str = "fold") -> DataFrame:
    """Assign every row to one of min(n_splits, groups) folds; a group's rows share a fold.

    Group sizes are counted in Spark; only the table of distinct sizes (at most about
    sqrt(2 * rows) entries) reaches the driver, which turns it into periodic assignment pieces.
    Each group's index within its size class comes from distributed positions, and its fold
    is read off the pieces, so the greedy rule is exact without a sequential pass over groups.
    """
    spark = df.sparkSession
    groups = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_size"))
    classes = groups.groupBy("_size").agg(F.count(F.lit(1)).alias("_m")).collect()
    n_groups = sum(r["_m"] for r in classes)
    k = min(n_splits, n_groups)
    if k == 0:
        return df.withColumn(fold_col, F.lit(None).cast("bigint")).limit(0)
    sizes = sorted(((int(r["_size"]), int(r["_m"])) for r in classes), reverse=True)
    pieces = _greedy_pieces(sizes, k)
    piece_df = spark.createDataFrame(
        [(s, a, e, folds) for s, a, e, folds in pieces], "_size bigint, _a bigint, _e bigint, _folds array<bigint>"
    )
    indexed = positions(groups.select(group_col, "_size"), ["_size"], [group_col]).select(group_col, "_size", F.col("_start").alias("_j"))
    located = indexed.join(piece_df, "_size").where((F.col("_j") >= F.col("_a")) & (F.col("_j") < F.col("_e")))
    folds = located.select(
        group_col,
        F.element_at("_folds", (((F.col("_j") - F.col("_a")) % F.size("_folds")) + 1).cast("int")).alias(fold_col),
    )
    return df.join(folds, group_col, "left")
