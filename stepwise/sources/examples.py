"""Turn raw tables into training examples: ``features array<double>`` and
``label double`` plus the identifying and ordering columns each job needs.

Invalid rows (null or non-finite values, malformed vectors) never reach a
trainer; each reader keeps only the columns it needs so the Parquet scan reads
nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.vectors import all_finite, is_finite
from stepwise.sources.tables import read_table


def to_examples(df: DataFrame, feature_cols, label_col, keep=()) -> DataFrame:
    """Project feature columns (or expressions) into an ``array<double>`` and a
    label; keeps the ``keep`` columns in front."""
    feats = [F.col(c) if isinstance(c, str) else c for c in feature_cols]
    label = F.col(label_col) if isinstance(label_col, str) else label_col
    return df.select(
        *keep,
        F.array(*[f.cast("double") for f in feats]).alias("features"),
        label.cast("double").alias("label"),
    )


# lineitem: x = (1, l_quantity/50, l_discount*10, l_tax*10), y = l_extendedprice/1e5
LINEITEM_VALUE_COLS = ("l_quantity", "l_discount", "l_tax", "l_extendedprice")


def lineitem_examples(lineitem: DataFrame, keep=("l_orderkey", "l_linenumber")) -> DataFrame:
    """Order lines as examples; rows with a null or non-finite value are dropped
    and repeated rows each count."""
    valid = F.lit(True)
    for c in LINEITEM_VALUE_COLS:
        valid = valid & is_finite(F.col(c))
    return to_examples(
        lineitem.where(valid),
        [F.lit(1.0), F.col("l_quantity") / F.lit(50.0), F.col("l_discount") * F.lit(10.0),
         F.col("l_tax") * F.lit(10.0)],
        F.col("l_extendedprice") / F.lit(1e5),
        keep=keep,
    )


def read_lineitem_examples(spark: SparkSession, base_dir: str,
                           keep=("l_orderkey", "l_linenumber")) -> DataFrame:
    return lineitem_examples(read_table(spark, base_dir, "lineitem"), keep=keep)


EMBEDDING_DIM = 64


def embeddings_examples(embeddings: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Embeddings with exactly ``dim`` finite elements and a label, as
    ``(vec_id, features, label)``."""
    feats = F.col("embedding").cast("array<double>")
    valid = (F.col("embedding").isNotNull() & (F.size("embedding") == F.lit(dim))
             & all_finite(feats) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    return embeddings.where(valid).select(
        "vec_id", feats.alias("features"), F.col("label").cast("double").alias("label"))


def read_embeddings_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return embeddings_examples(read_table(spark, base_dir, "embeddings"))


def events_examples(events: DataFrame) -> DataFrame:
    """Events whose ``props`` is a JSON object with a numeric member ``k``:
    x = (1, k/100), y = value/100, with the per-user order columns
    ``(ts, event_id, value, k)``."""
    k = F.from_json(F.col("props"), "k double")["k"]
    parsed = events.select("user_id", "ts", "event_id", "value", k.alias("k"))
    valid = (F.col("user_id").isNotNull() & F.col("ts").isNotNull()
             & is_finite(F.col("value")) & is_finite(F.col("k")))
    return parsed.where(valid).select(
        "user_id", "ts", "event_id", "value", "k",
        F.array(F.lit(1.0), F.col("k") / F.lit(100.0)).alias("features"),
        (F.col("value") / F.lit(100.0)).alias("label"),
    )


def read_events_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return events_examples(read_table(spark, base_dir, "events"))


def synth_linear(nation: DataFrame, n: int = 1000, offset: float = 5.0) -> DataFrame:
    """The noise-free linear table: for i in 1..n, x1 = i, x2 = i + offset,
    y = 5i + 2.

    The ids come from the nation keys 0 to 9 as digits:
    i = 1 + 100a + 10b + d over all triples (a, b, d), keeping i <= n.  The
    keys are gathered into one bounded array (at most ten values) and expanded
    with generators, so no join is needed."""
    if n > 1000:
        raise ValueError("synth_linear builds at most 1000 rows")
    digits = (nation.where((F.col("n_nationkey") >= 0) & (F.col("n_nationkey") <= 9))
              .agg(F.array_sort(F.collect_set("n_nationkey")).alias("keys")))
    rows = (digits
            .select(F.explode("keys").alias("a"), "keys")
            .select("a", F.explode("keys").alias("b"), "keys")
            .select("a", "b", F.explode("keys").alias("d"))
            .select((F.lit(1) + F.lit(100) * F.col("a") + F.lit(10) * F.col("b") + F.col("d"))
                    .cast("bigint").alias("row_id"))
            .where(F.col("row_id") <= F.lit(n)))
    i = F.col("row_id").cast("double")
    return rows.select(
        "row_id",
        i.alias("x1"),
        (i + F.lit(float(offset))).alias("x2"),
        (F.lit(5.0) * i + F.lit(2.0)).alias("y"),
    )


def flat_examples(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """``(row_id, x1, x2, y)`` rows as ``(row_id, features, label)``."""
    return to_examples(df, ["x1", "x2"], "y", keep=(id_col,))
