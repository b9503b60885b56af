"""LIBSVM text lines: ``label idx:value idx:value ...`` with 1-based indices.

Lines are parsed with built-in string and array functions: trimmed, split on
runs of spaces and tabs, blank and ``#`` lines skipped.  A line is valid when
the label is a finite decimal number and every further token is ``i:v`` with
``i >= 1`` strictly ascending and ``v`` a finite decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
FEATURE_PATTERN = rf"^\d+:{DECIMAL}\z"
LABEL_PATTERN = rf"^{DECIMAL}\z"


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``label``, ``feat_idx``, ``feat_val`` and ``valid`` to each
    non-blank, non-comment line (others are dropped)."""
    text = F.regexp_replace(F.col(line), r"^[ \t]+|[ \t]+$", "")
    kept = lines.withColumn("_text", text).where(
        (F.col("_text") != "") & ~F.col("_text").startswith("#"))
    tokens = F.split(F.col("_text"), "[ \t]+")
    feats = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    parsed = kept.select(
        "*",
        F.get(tokens, 0).alias("_label"),
        feats.alias("_feats"))
    idx = F.transform("_feats", lambda t: F.substring_index(t, ":", 1).try_cast("int"))
    val = F.transform("_feats", lambda t: F.substring_index(t, ":", -1).try_cast("double"))
    parsed = parsed.withColumns({
        "label": F.when(F.col("_label").rlike(LABEL_PATTERN), F.col("_label").try_cast("double")),
        "feat_idx": idx, "feat_val": val})
    ascending = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size("feat_idx") - 1, F.lit(1))),
        F.lit(True),
        lambda acc, i: acc & ((F.size("feat_idx") < 2)
                              | (F.get(F.col("feat_idx"), i) > F.get(F.col("feat_idx"), i - 1))))
    valid = (
        F.col("label").isNotNull() & _finite(F.col("label"))
        & F.forall("_feats", lambda t: t.rlike(FEATURE_PATTERN))
        & F.forall("feat_idx", lambda i: i.isNotNull() & (i >= 1))
        & F.forall("feat_val", lambda v: v.isNotNull() & _finite(v))
        & ascending)
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_text", "_label", "_feats")
