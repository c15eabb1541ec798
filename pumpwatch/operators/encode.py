"""Label codes, state folding and size-checked lookup joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.schemas import HEALTH_CLASSES, TERMINAL_STATES

# Lookup tables up to this many rows are broadcast; larger ones use a shuffle join
# (AQE splits skewed partitions of the large side).
BROADCAST_ROWS = 2_000_000
# Category lists up to this size are applied as an in-plan map literal.
MAX_LITERAL_LABELS = 50_000


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is within ``max_rows``."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def fit_codes(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` sorted by code point, numbered 0..n-1.

    The distinct step is a partial aggregation; only the distinct values are
    ranked, in one ordered window over that (category-sized) set.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    # Spark's binary string order (UTF-8 bytes) is code point order
    return values.withColumn("code", (F.row_number().over(Window.orderBy("value")) - 1).cast("int"))


def fitted_labels(df: DataFrame, column: str) -> list[str]:
    """Fitted labels in code order (the category list, like a fitted string indexer)."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    # one bounded job: at most MAX_LITERAL_LABELS + 1 values ever reach the driver
    got = values.orderBy("value").limit(MAX_LITERAL_LABELS + 1).collect()
    if len(got) > MAX_LITERAL_LABELS:
        raise ValueError(f"{column} has more than {MAX_LITERAL_LABELS} distinct values; use encode_by_join")
    return [r["value"] for r in got]


def code_of(c: Column, labels: list[str], default=None) -> Column:
    """Code of ``c`` in ``labels`` (map literal in the plan); ``default`` when unknown or null."""
    if not labels:
        return F.lit(default).cast("int")
    mapping = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(i))])
    code = F.try_element_at(mapping, c)
    return F.coalesce(code, F.lit(default)).cast("int") if default is not None else code.cast("int")


def encode_strict(df: DataFrame, column: str, labels: list[str], out_col: str) -> DataFrame:
    """Apply fitted codes; any value outside the fitted labels is an error (NULL stays NULL)."""
    coded = df.withColumn(out_col, code_of(F.col(column), labels))
    unknown = coded.where(F.col(column).isNotNull() & F.col(out_col).isNull()).select(column).distinct().limit(20).collect()
    if unknown:
        raise ValueError(f"Unknown {column} value(s): {sorted(r[0] for r in unknown)}")
    return coded


def encode_by_join(df: DataFrame, column: str, codes: DataFrame, out_col: str, default=None) -> DataFrame:
    """Encode with a fitted code table of any size (size-checked join)."""
    joined = lookup_join(df, codes.withColumnRenamed("value", "_v").withColumnRenamed("code", out_col), df[column] == F.col("_v"))
    joined = joined.drop("_v")
    if default is not None:
        joined = joined.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(default)))
    return joined


def fold_state(state: Column) -> tuple[Column, Column, Column]:
    """(health_state, class_id, is_terminal) of a raw failure state matched exactly;
    all NULL for unknown or null states."""
    health = (
        F.when(state == "Normal", "Normal")
        .when(state == "Warning", "Warning")
        .when(state.isin("Critical", *TERMINAL_STATES), "Critical")
    )
    class_id = F.when(health.isNotNull(), F.array_position(F.array(*[F.lit(x) for x in HEALTH_CLASSES]), health) - 1).cast("int")
    terminal = F.when(health.isNotNull(), state.isin(*TERMINAL_STATES))
    return health, class_id, terminal


def fold_states(df: DataFrame, state_col: str = "failure_state") -> DataFrame:
    health, class_id, terminal = fold_state(F.col(state_col))
    return df.withColumn("health_state", health).withColumn("class_id", class_id).withColumn("is_terminal", terminal)
