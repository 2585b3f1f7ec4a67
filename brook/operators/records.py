"""Turning raw feed lines into typed rows, and routing rows by tag.

Parsing never raises by default: each line is classified once, good rows go
on, bad rows keep their line and a reason so they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.text import INTEGER_PATTERN

_INT_BITS = {"int": 32, "bigint": 64}


def classify_delimited(
    df: DataFrame,
    line_col: str,
    fields: list[tuple[str, str]],
    sep: str = ",",
) -> DataFrame:
    """Split ``line_col`` at every ``sep`` and type the leading fields.

    ``fields`` lists (name, type) with type ``string``, ``int`` or ``bigint``.
    Strings are kept exactly; integers must be an optional sign and ASCII
    digits within range. Extra trailing fields are ignored. Adds the typed
    columns, ``_ok`` and ``reason`` (null when the line is good).
    """
    parts = F.split(F.col(line_col), sep.replace("|", "\\|"), -1)
    out = df.withColumn("_parts", parts)
    reason = F.when(F.size("_parts") < len(fields), F.lit(f"fewer than {len(fields)} fields"))
    typed = []
    for i, (name, typ) in enumerate(fields):
        raw = F.col("_parts").getItem(i)
        if typ == "string":
            typed.append(F.when(F.size("_parts") > i, raw).alias(name))
            continue
        if typ not in _INT_BITS:
            raise ValueError(f"unsupported field type {typ}")
        ok_text = raw.rlike(INTEGER_PATTERN)
        value = F.when(F.size("_parts") > i, F.when(ok_text, raw.try_cast(typ)))
        reason = reason.when(value.isNull(), F.lit(f"{name} is not a {_INT_BITS[typ]}-bit integer"))
        typed.append(value.alias(name))
    return out.select(*df.columns, *typed, reason.alias("reason")).withColumn(
        "_ok", F.col("reason").isNull()
    )


def split_good_bad(classified: DataFrame, good_cols: list[str], bad_cols: list[str],
                   on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """The good rows and the bad rows of a classified frame.

    ``on_error``: ``quarantine`` (bad rows returned separately), ``drop``
    (bad rows discarded) or ``fail`` (the job fails on the first bad row).
    """
    if on_error == "fail":
        checked = classified.withColumn(
            "_ok", F.when(F.col("_ok"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("bad line: "), F.col("reason")))
            ).cast("boolean")
        )
        return checked.where("_ok").select(*good_cols), classified.limit(0).select(*bad_cols)
    good = classified.where(F.col("_ok")).select(*good_cols)
    bad = classified.where(~F.col("_ok")).select(*bad_cols)
    if on_error == "drop":
        bad = bad.limit(0)
    return good, bad


def tag_rows(df: DataFrame, cases: list[tuple[Column, str]], default: str, tag_col: str = "tag") -> DataFrame:
    """Add a tag column: the first matching case's tag, else ``default``."""
    expr = None
    for cond, tag in cases:
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(tag_col, expr)


# JSON value types as reported by ``schema_of_variant``.
JSON_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
JSON_NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE")


def json_object(line: Column | str) -> Column:
    """The trimmed text parsed as strict JSON, or null unless it is one object.

    Cut-short text, missing commas, trailing content and duplicate keys are
    not JSON; arrays, strings and numbers are not objects.
    """
    col = F.col(line) if isinstance(line, str) else line
    trimmed = F.regexp_replace(col, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    # The parser stops after the first value and ignores what follows. In an
    # array, the text must end where a closing mark that it cannot contain begins.
    mark = F.xxhash64(trimmed).cast("string")
    v = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(',"'), mark, F.lit('"]')))
    first = F.try_variant_get(v, "$[0]", "variant")
    alone = F.try_variant_get(v, "$[1]", "string") == mark
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT<"), first)


def json_type(obj: Column, field: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (null)...;
    null when the field is absent."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{field}", "variant"))


def json_is(obj: Column, field: str, *types: str) -> Column:
    """The field is absent, JSON null, or of one of ``types`` (prefix match)."""
    t = json_type(obj, field)
    ok = t.isNull() | (t == "VOID")
    for typ in types:
        ok = ok | t.startswith(typ)
    return ok


def json_get(obj: Column, field: str, spark_type: str) -> Column:
    """Field value cast to ``spark_type``; null when absent, null or not castable."""
    return F.try_variant_get(obj, f"$.{field}", spark_type)
