"""Conforming a load to the stored table and replacing the snapshot safely.

A Parquet overwrite is not atomic, so a refresh never writes over the table
readers use. It writes a new versioned folder, checks it, and only then
publishes a small pointer file naming the new version; readers follow the
newest pointer. A failed or empty load leaves the previous snapshot in
place, and nothing written earlier is ever removed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.numbers import parse_integer_code
from sentinela.functions.text import blank_to_null
from sentinela.schema import INTEGER_CODE_COLUMNS, MANAGED_COLUMNS, REQUIRED_LOAD_COLUMNS, WIDE_INTEGER_CODE_COLUMNS

POINTER = "_CURRENT"


class LoadError(RuntimeError):
    """A load that must not replace the stored snapshot."""


@dataclass
class Conformed:
    frame: DataFrame
    kept: list[str]
    extra: list[str]
    missing: list[str]


def conform_schema(
    df: DataFrame,
    target_columns: Sequence[str],
    carry: Sequence[str] = ("ingest_seq",),
    required: Sequence[str] = REQUIRED_LOAD_COLUMNS,
    present: Sequence[str] | None = None,
) -> Conformed:
    """Keep the columns whose names equal (case-sensitively) a target
    column, in target order; report extra and missing ones.

    ``present`` lists the columns the load actually carries when ``df`` has
    placeholders for columns no input file had. Missing columns are not
    added; a missing required column is an error.
    """
    have = list(present) if present is not None else [c for c in df.columns if c not in carry]
    targets = [c for c in target_columns if c not in MANAGED_COLUMNS]
    kept = [c for c in targets if c in have]
    extra = [c for c in have if c not in targets]
    missing = [c for c in targets if c not in have]
    absent_required = [c for c in required if c not in kept]
    if absent_required:
        raise LoadError(f"load lacks required columns: {', '.join(absent_required)}")
    return Conformed(df.select(*carry, *kept), kept, extra, missing)


def normalize_cells(df: DataFrame, columns: Sequence[str] | None = None, null_as: str | None = None) -> DataFrame:
    """Make cells storable as text-friendly values.

    Text is stripped and an empty result becomes null; NaN becomes null;
    timestamps become 'yyyy-MM-dd HH:mm:ss' text; arrays, maps and structs
    become JSON text, or null when empty. ``columns`` limits the change to
    some columns; ``null_as`` fills the remaining nulls of text columns
    (for targets that do not accept nulls).
    """
    chosen = set(df.columns if columns is None else columns)
    out = []
    for field in df.schema.fields:
        c, kind = F.col(field.name), field.dataType.typeName()
        if field.name not in chosen:
            out.append(c)
            continue
        if kind == "string":
            value = blank_to_null(c)
        elif kind in ("double", "float"):
            value = F.when(~F.isnan(c), c)
        elif kind in ("timestamp", "timestamp_ntz"):
            value = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif kind in ("array", "map"):
            value = F.when(F.size(c) > 0, F.to_json(c))
        elif kind == "struct":
            value = F.to_json(c)
        else:
            value = c
        if null_as is not None and kind in ("string", "timestamp", "timestamp_ntz", "array", "map", "struct"):
            value = F.coalesce(value, F.lit(null_as))
        out.append(value.alias(field.name))
    return df.select(*out)


def coerce_codes(df: DataFrame) -> DataFrame:
    """Code and sequence columns as integers; other text becomes null.
    The 17-digit process number is kept whole as decimal(38,0)."""
    out = []
    for c in df.columns:
        if c in INTEGER_CODE_COLUMNS:
            out.append(parse_integer_code(c, "bigint").alias(c))
        elif c in WIDE_INTEGER_CODE_COLUMNS:
            out.append(parse_integer_code(c, "decimal(38,0)").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _pointers(spark: SparkSession, root: str) -> list[str]:
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(base) if st.getPath().getName().startswith(POINTER + "-"))


def newest_pointer(spark: SparkSession, root: str) -> dict | None:
    """What the newest pointer file says, or None before the first load."""
    names = _pointers(spark, root)
    if not names:
        return None
    fs, pointer = _fs(spark, f"{root}/{names[-1]}")
    stream = fs.open(pointer)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return json.loads(reader.readLine())
    finally:
        stream.close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The version folder readers use now, or None before the first load."""
    content = newest_pointer(spark, root)
    return content["version"] if content else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise LoadError(f"no snapshot has been published under {root}")
    return spark.read.parquet(f"{root}/{version}")


def publish_pointer(spark: SparkSession, root: str, content: dict) -> None:
    """Point readers at a new version: write a new pointer file under a hidden
    name, then rename it to the next sequence number after the newest
    pointer. A rename to a new name is atomic on HDFS-like stores and fails
    if another publisher took that number first; no earlier file is
    touched."""
    names = _pointers(spark, root)
    seq = int(names[-1].split("-")[1]) + 1 if names else 1
    fs, final = _fs(spark, f"{root}/{POINTER}-{seq:012d}")
    _, staged = _fs(spark, f"{root}/.{POINTER}-{seq:012d}-{uuid.uuid4().hex}.tmp")
    out = fs.create(staged, False)
    try:
        out.write(bytearray(json.dumps(content).encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(staged, final):
        raise LoadError(f"another publisher took pointer {final}; nothing was switched in")


def publish_snapshot(spark: SparkSession, df: DataFrame, root: str, expected_rows: int | None = None) -> tuple[str, int]:
    """Write ``df`` as a new version under ``root``, check it, then switch.

    Returns the version name and the rows written. Raises ``LoadError``
    (leaving the current snapshot untouched) when the written table does not
    hold the expected number of rows.
    """
    version = f"v-{uuid.uuid4().hex}"
    path = f"{root}/{version}"
    df.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path).count()
    if expected_rows is not None and written != expected_rows:
        raise LoadError(f"snapshot {version} holds {written} rows, expected {expected_rows}")
    publish_pointer(spark, root, {"version": version})
    return version, written


def load_outcome(rate: F.Column) -> F.Column:
    return (
        F.when(rate > 90, "success")
        .when(rate > 50, "partial")
        .when(rate > 0, "problems")
        .otherwise("failed")
    )


def load_report(spark: SparkSession, offered: int, loaded: int) -> DataFrame:
    """Rows offered, loaded and failed, the success rate and its band."""
    base = spark.createDataFrame([(int(offered), int(loaded))], "offered bigint, loaded bigint")
    rate = F.when(F.col("offered") > 0, F.col("loaded") * F.lit(100.0) / F.col("offered")).otherwise(F.lit(0.0))
    return base.select(
        "offered",
        "loaded",
        (F.col("offered") - F.col("loaded")).alias("failed"),
        rate.alias("rate"),
        load_outcome(rate).alias("outcome"),
    )


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    jdbc_url: str | None = None,
    properties: dict | None = None,
    batch_size: int = 1000,
) -> int:
    """Replace a stored table with ``df`` and return the rows written.

    For a Parquet folder this is ``publish_snapshot`` (new version, check,
    atomic pointer switch). For a JDBC table the rows go first to a staging
    table ``<target>_staging``, are counted back, and only then overwrite
    the target with ``truncate`` (keeping its definition) in batches of
    ``batch_size``.
    """
    if jdbc_url is None:
        _, written = publish_snapshot(spark, df, target)
        return written
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    staging = f"{target}_staging"
    df.write.jdbc(jdbc_url, staging, mode="overwrite", properties=props)
    staged = spark.read.jdbc(jdbc_url, staging, properties=props)
    written = staged.count()
    staged.write.jdbc(jdbc_url, target, mode="overwrite", properties=dict(props, truncate="true"))
    return written
