"""Column expressions shared by the jobs. All are built-in Spark expressions (codegen, no UDFs).

NULL hygiene follows one rule: NaN and infinities are missing values. Spark treats NaN as a
value larger than any other (``NaN > 0`` is true), so every comparison of a measured double goes
through :func:`clean` or :func:`positive` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.spec import CELL_OPERATIONS, GEOMETRY_COLUMNS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """NaN as NULL."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite(c: str | Column) -> Column:
    """NaN and +-infinity as NULL; the value as double otherwise."""
    c = col(c).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def present(c: str | Column) -> Column:
    """True when the double is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def positive(c: str | Column) -> Column:
    """True when the double is present and > 0 (the sentinel -1 and 0 fail)."""
    c = col(c)
    return present(c) & (c > 0)


def all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- architecture strings

# An architecture token is a name of [a-z0-9_] followed by '~' and the input node number.
ARCH_TOKEN_PATTERN = r"([a-z0-9_]+)~\d+"


def op_tokens(arch_str: str | Column = "arch_str") -> Column:
    return F.regexp_extract_all(col(arch_str), F.lit(ARCH_TOKEN_PATTERN), 1)


def count_of(tokens: Column, op: str) -> Column:
    """Elements of a token array equal to ``op``: the array's size less its size without them.

    ``array_remove`` is compiled with the rest of the stage, unlike a lambda ``filter``.
    """
    return (F.size(tokens) - F.size(F.array_remove(tokens, F.lit(op)))).cast("bigint")


def op_count(op: str, arch_str: str | Column = "arch_str") -> Column:
    """Number of tokens whose operation name equals ``op`` exactly; NULL for a NULL string."""
    s = col(arch_str)
    return F.when(s.isNotNull(), count_of(op_tokens(s), op))


def op_count_columns(arch_str: str | Column = "arch_str") -> dict[str, Column]:
    return {f"op_count_{op}": op_count(op, arch_str) for op in CELL_OPERATIONS}


def add_op_counts(df, arch_str: str | Column = "arch_str", skip_present: bool = False):
    """Add the five ``op_count_*`` columns, tokenising each architecture string once.

    The token array is a temporary column, so the regular expression runs once per row rather
    than once per operation (common-subexpression elimination does not reach into the NULL
    guard of each count).
    """
    names = [f"op_count_{op}" for op in CELL_OPERATIONS]
    if skip_present and all(n in df.columns for n in names):
        return df
    tokens = F.col("_op_tokens")
    counts = {
        f"op_count_{op}": F.when(tokens.isNotNull(), count_of(tokens, op))
        for op in CELL_OPERATIONS
    }
    return df.withColumn("_op_tokens", op_tokens(arch_str)).withColumns(counts).drop("_op_tokens")


# ---------------------------------------------------------------- block names

# A block name encodes its geometry; only a full match (no prefix, suffix or newline) parses.
BLOCK_NAME_PATTERN = (
    r"^ConvBlock_H(\d+)_W(\d+)_Cin(\d+)_Cout(\d+)_exp(\d+)_kernel(\d+)_stride(\d+)_group(\d+)\z"
)


def block_geometry_columns(block_name: str | Column = "block_name") -> dict[str, Column]:
    """The eight geometry integers parsed from a block name, all NULL when it does not match."""
    name = col(block_name)
    matches = name.rlike(BLOCK_NAME_PATTERN)
    out = {}
    for i, geometry in enumerate(GEOMETRY_COLUMNS, start=1):
        digits = F.regexp_extract(name, BLOCK_NAME_PATTERN, i)
        out[geometry] = F.when(matches, digits.try_cast("bigint"))
    return out


def geometry_complete() -> Column:
    return all_present(GEOMETRY_COLUMNS)


# ---------------------------------------------------------------- benchmark device families

# A benchmark device name ends in its hardware version, as in ``<family>_v<n>``.
DEVICE_VERSION_SUFFIX = r"_v\d+$"


def device_family(device: str | Column = "device") -> Column:
    """The device name without its ``_v<n>`` version suffix; a name without one is its own family."""
    return F.regexp_replace(col(device), DEVICE_VERSION_SUFFIX, "")


# ---------------------------------------------------------------- phone identifiers


def device_id_from_model(device_model: str | Column = "device_model") -> Column:
    """Stable phone id from a free-form model string.

    Lower-case; two known phone families map to fixed ids; otherwise runs of characters outside
    [a-z0-9] become '_' with edge '_' trimmed; NULL or empty gives 'android_device'.
    """
    lowered = F.lower(col(device_model))
    slug = F.regexp_replace(F.regexp_replace(lowered, r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    return (
        F.when(lowered.contains("lm-g850") | lowered.contains("lg g8x"), F.lit("lg_g8x_thinq"))
        .when(lowered.contains("redmi note 9 pro"), F.lit("redmi_note_9_pro"))
        .otherwise(F.coalesce(F.nullif(slug, F.lit("")), F.lit("android_device")))
    )


# ---------------------------------------------------------------- block cost formulas


def cost_feature_columns() -> dict[str, Column]:
    """Output size, multiply-accumulates, FLOPs and parameters of a convolution block.

    Integer arithmetic on longs; no bias term and no projection layer. Any NULL input gives
    NULL outputs; a zero stride or zero input area gives NULL where it would divide.
    """
    ex = "(cin * expansion)"
    groups = (
        f"CASE WHEN `group` <> 0 AND {ex} % `group` = 0 AND cout % `group` = 0 THEN `group` "
        f"WHEN `group` IS NOT NULL AND {ex} IS NOT NULL AND cout IS NOT NULL THEN CAST(1 AS BIGINT) END"
    )
    out_h = "CAST(ceil(try_divide(input_h, stride)) AS BIGINT)"
    out_w = "CAST(ceil(try_divide(input_w, stride)) AS BIGINT)"
    expand_params = f"CASE WHEN expansion > 1 THEN cin * {ex} WHEN expansion IS NOT NULL AND cin IS NOT NULL THEN CAST(0 AS BIGINT) END"
    spatial_params = f"kernel * kernel * ({ex} div ({groups})) * cout"
    expand_macs = f"input_h * input_w * ({expand_params})"
    spatial_macs = f"({out_h}) * ({out_w}) * ({spatial_params})"
    macs = f"(({expand_macs}) + ({spatial_macs}))"
    return {
        "expanded_channels": F.expr(ex),
        "output_h": F.expr(out_h),
        "output_w": F.expr(out_w),
        "effective_groups": F.expr(groups),
        "expand_macs": F.expr(expand_macs),
        "spatial_macs": F.expr(spatial_macs),
        "estimated_macs": F.expr(macs),
        "estimated_flops": F.expr(f"2 * {macs}"),
        "estimated_params": F.expr(f"({expand_params}) + ({spatial_params})"),
        "macs_per_input_pixel": F.expr(f"try_divide(CAST({macs} AS DOUBLE), CAST(input_h * input_w AS DOUBLE))"),
    }


def tops(flops: str | Column, ms: str | Column) -> Column:
    """Tera-operations per second achieved by ``flops`` in ``ms`` milliseconds; NULL at zero time."""
    t = col(ms).cast("double")
    return F.when(t != 0, F.try_divide(col(flops).cast("double"), t / 1000.0) / 1e12)
