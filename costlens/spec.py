"""Feature specifications of the two search spaces and the fixed names the jobs share."""

from __future__ import annotations

from dataclasses import dataclass

# The five cell-space operations counted in an architecture string, in feature order.
CELL_OPERATIONS = ("avg_pool_3x3", "nor_conv_1x1", "nor_conv_3x3", "skip_connect", "none")
OP_COUNT_COLUMNS = tuple(f"op_count_{op}" for op in CELL_OPERATIONS)

# The eight integer geometry columns of a block, in feature order.
GEOMETRY_COLUMNS = ("input_h", "input_w", "cin", "cout", "expansion", "kernel", "stride", "group")

# Candidate regressors in comparison order; a tie on MAE goes to the earlier one.
MODEL_ORDER = ("linear_regression", "gradient_boosting", "mlp")

# Latency tiers in their natural order.
TIER_ORDER = ("fast", "medium", "slow")

CELL_SPACE = "cell_space"
BLOCK_SPACE = "block_space"
TARGETS = ("latency", "energy")

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns a search space's models use, and its key columns."""

    search_space: str
    table: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    keys: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric


CELL_SPEC = FeatureSpec(
    search_space=CELL_SPACE,
    table="cell_results",
    categorical=("dataset", "device"),
    numeric=("base_channels", "num_cells", "num_classes") + OP_COUNT_COLUMNS,
    keys=("dataset", "arch_id", "device"),
)

BLOCK_SPEC = FeatureSpec(
    search_space=BLOCK_SPACE,
    table="block_results",
    categorical=("device",),
    numeric=GEOMETRY_COLUMNS,
    keys=("block_id", "device"),
)

SPECS = {CELL_SPACE: CELL_SPEC, BLOCK_SPACE: BLOCK_SPEC}

# Raw cell columns that must be present for a row to be scored (the counts derive from arch_str).
CELL_RAW_FEATURES = ("dataset", "device", "base_channels", "num_cells", "num_classes", "arch_str")

# Field-validation model inputs and targets.
FIELD_FEATURES = GEOMETRY_COLUMNS + ("predicted_latency",)
FIELD_TARGETS = ("measured_median_ms", "cpu_per_run_ms", "pss_delta_kb", "native_heap_delta_kb")


def spec_for(search_space: str) -> FeatureSpec:
    """Look up a search space by name or by its table name."""
    for spec in SPECS.values():
        if search_space in (spec.search_space, spec.table):
            return spec
    raise ValueError(f"unknown search space {search_space!r}; known: {sorted(SPECS)}")
