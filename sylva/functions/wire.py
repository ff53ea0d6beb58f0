"""Column expressions for the comma-separated transaction wire format.

Train lines are ``f0,...,f7,label,5,key``, test lines ``f0,...,f7,label,-5,key``
and predict lines ``f0,...,f7,-10,key``.  Everything here is a built-in Spark
expression, so parsing runs inside whole-stage code generation on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters stripped from both ends of a line: every code point up to
#: U+0020 (controls, tab, CR, LF, space) and the byte-order mark U+FEFF.
TRIM_CHARS = "".join(chr(c) for c in range(0x21)) + "﻿"

#: ASCII decimal with optional sign, fraction and exponent, spaces around.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
#: ASCII integer with optional sign and leading zeros, spaces around.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

#: Purpose codes: 5 trains, -5 is a labelled test row, -10 is a row to predict.
TRAIN, TEST, PREDICT = 5, -5, -10
PURPOSES = (TRAIN, TEST, PREDICT)

#: Reasons a line is rejected, in the order they are checked.
REJECT_REASONS = ("empty", "purpose", "field_count", "feature", "label", "key")


def trim_line(value: Column) -> Column:
    return F.btrim(value, F.lit(TRIM_CHARS))


def parse_integer(text: Column) -> Column:
    """Signed 64-bit integer, or NULL when the text is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Finite double from an ASCII decimal, or NULL."""
    value = F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def with_parsed_line(df: DataFrame, value: str, n_features: int = 8, name: str = "parsed") -> DataFrame:
    """Add a struct column ``name`` parsing the wire-format line in ``value``.

    Fields: ``reason`` (NULL when accepted, else the first of
    :data:`REJECT_REASONS` that applies), ``record_id``, ``purpose``,
    ``label`` (NULL for predict lines) and ``features`` (``n_features``
    doubles).  Field values are only meaningful when ``reason`` is NULL.

    The steps are separate projections so that the split of a long line and
    each parsed field are computed once per row and reused.
    """
    raw = F.col(value)
    trimmed = df.withColumn("_t", trim_line(raw))
    split = trimmed.withColumn("_f", F.split(F.col("_t"), ",", -1)).withColumn("_n", F.size("_f"))
    f, n = F.col("_f"), F.col("_n")
    fields = (
        split.withColumn("_p", parse_integer(F.when(n >= 2, F.element_at(f, n - 1))))
        .withColumn("_x", F.array(*[parse_decimal(F.try_element_at(f, F.lit(i))) for i in range(1, n_features + 1)]))
        .withColumn("_l", parse_integer(F.try_element_at(f, F.lit(n_features + 1))))
        .withColumn("_k", parse_integer(F.try_element_at(f, F.lit(-1))))
    )
    purpose = F.when(F.col("_p").isin(*PURPOSES), F.col("_p").cast("int"))
    typed = fields.withColumn("_purpose", purpose)
    labelled = F.col("_purpose").isin(TRAIN, TEST)
    expected = F.when(labelled, F.lit(n_features + 3)).otherwise(F.lit(n_features + 2))
    features_ok = F.lit(True)
    for i in range(n_features):
        features_ok = features_ok & F.col("_x")[i].isNotNull()
    label_ok = ~labelled | F.col("_l").isin(0, 1)
    reason = (
        F.when(raw.isNull() | (F.length("_t") == 0), F.lit("empty"))
        .when(F.col("_purpose").isNull(), F.lit("purpose"))
        .when(n != expected, F.lit("field_count"))
        .when(~features_ok, F.lit("feature"))
        .when(~label_ok, F.lit("label"))
        .when(F.col("_k").isNull(), F.lit("key"))
    )
    parsed = F.struct(
        reason.alias("reason"),
        F.col("_k").alias("record_id"),
        F.col("_purpose").alias("purpose"),
        F.when(labelled, F.col("_l").cast("int")).alias("label"),
        F.col("_x").alias("features"),
    )
    # The struct comes out of a one-row generator: a filter on its fields then
    # stays above it instead of being pushed down and re-deriving every step.
    scratch = ["_t", "_f", "_n", "_p", "_x", "_l", "_k", "_purpose"]
    kept = [c for c in df.columns if c != name]
    return typed.select(*kept, *scratch, F.explode(F.array(parsed)).alias(name)).drop(*scratch)


def with_double_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the double ``source`` as the vote lines print it.

    The shortest decimal that reads back to the same double, with at least one
    fraction digit; plain notation for magnitudes in ``[1e-3, 1e7)`` and
    ``m.mmmE±n`` otherwise (``0.75``, ``1.0``, ``0.0``, ``1.0E-4``).

    Spark's double-to-string cast always reads back exactly but may carry a
    digit more than needed, so the two next-shorter ``%e`` renderings are
    tried first and the shortest one that reads back wins.  Each step is its
    own projection so every intermediate is computed once per row.
    """
    x = F.col(source)
    java = x.cast("string")
    sig = F.regexp_replace(F.regexp_replace(F.substring_index(java, "E", 1), r"[-.]", ""), r"^0+|0+$", "")

    def sci_with(digits: Column) -> Column:
        fmt = F.concat(F.lit("%."), F.greatest(digits - 1, F.lit(0)).cast("string"), F.lit("e"))
        return F.call_function("format_string", fmt, x)

    step1 = df.withColumn("_java", java).withColumn("_d", F.greatest(F.length(sig), F.lit(1)))
    d = F.col("_d")
    step2 = step1.withColumn("_c2", sci_with(d - 2)).withColumn("_c1", sci_with(d - 1)).withColumn("_c0", sci_with(d))
    sci = (
        F.when((d > 2) & (F.col("_c2").try_cast("double") == x), F.col("_c2"))
        .when((d > 1) & (F.col("_c1").try_cast("double") == x), F.col("_c1"))
        .otherwise(F.col("_c0"))
    )
    step3 = step2.withColumn("_sci", sci)
    step4 = (
        step3.withColumn("_exp", F.substring_index("_sci", "e", -1).cast("int"))
        .withColumn(
            "_digits",
            F.regexp_replace(F.regexp_replace(F.substring_index("_sci", "e", 1), r"[-.]", ""), r"(?<=.)0+$", ""),
        )
        .withColumn("_sign", F.when(F.startswith(F.col("_java"), F.lit("-")), F.lit("-")).otherwise(F.lit("")))
    )
    digits, exponent, sign = F.col("_digits"), F.col("_exp"), F.col("_sign")
    rest = F.substring(digits, 2, 64)
    scientific = F.concat(
        sign, F.substring(digits, 1, 1), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest),
        F.lit("E"), exponent.cast("string"),
    )
    # Plain form: the decimal point goes after exponent + 1 digits.
    int_len = exponent + 1
    step5 = step4.withColumn(
        "_padded",
        F.when(int_len <= 0, F.concat(F.repeat(F.lit("0"), -int_len + 1), digits)).otherwise(
            F.rpad(digits, F.greatest(F.length(digits), int_len + 1), F.lit("0"))
        ),
    ).withColumn("_point", F.when(int_len <= 0, F.lit(1)).otherwise(int_len))
    frac_trim = F.regexp_replace(F.substring(F.col("_padded"), F.col("_point") + 1, 64), r"0+$", "")
    plain = F.concat(
        sign, F.substring(F.col("_padded"), 1, F.col("_point")), F.lit("."),
        F.when(frac_trim == "", F.lit("0")).otherwise(frac_trim),
    )
    magnitude = F.abs(x)
    text = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x) | (magnitude == F.lit(float("inf"))), F.col("_java"))
        .when(x == 0, F.concat(sign, F.lit("0.0")))
        .when((magnitude >= 1e-3) & (magnitude < 1e7), plain)
        .otherwise(scientific)
    )
    scratch = ["_java", "_d", "_c2", "_c1", "_c0", "_sci", "_exp", "_digits", "_sign", "_padded", "_point"]
    return step5.withColumn(target, text).drop(*scratch)
