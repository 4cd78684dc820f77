"""Parsing whole JSON files of people into rows.

A file is valid when its whole content is one strict JSON document that is
an array of objects or a lone object (a one-element array).  Each object is
a person: ``name`` is the JSON string under "name" unchanged, ``age`` the JSON
integer under "age"; a missing key or a JSON null gives null.  Files are
parsed where they sit, one row per file, so there is no shuffle; invalid
files come out as rows of their own instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.decode import strict_json, variant_kind
from rivulet.functions.ids import row_id
from rivulet.operators.messages import INTEGER_KINDS


def parse_files(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Adds ``_elements`` (the person objects) and ``_valid`` to every file row; parsed once.

    Feed the result to ``people_of`` and ``bad_files_of`` to land people and
    quarantine bad files from one parse.
    """
    return _documents(files, content_col)


def _documents(files: DataFrame, content_col: str) -> DataFrame:
    """Adds ``_elements`` (the person objects) and ``_valid``; each stage is parsed once."""
    df = files.withColumn("_doc", strict_json(content_col))
    df = df.withColumn("_kind", variant_kind(F.col("_doc")))
    elements = F.when(F.col("_kind") == "OBJECT", F.array("_doc")).when(
        F.col("_kind") == "ARRAY", F.try_variant_get("_doc", "$", "array<variant>")
    )
    df = df.withColumn("_elements", elements)
    valid = F.col("_elements").isNotNull() & F.forall("_elements", lambda e: variant_kind(e) == "OBJECT")
    return df.withColumn("_valid", F.coalesce(valid, F.lit(False))).drop("_doc", "_kind")


def bad_files(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``path`` of every file whose content is not a valid people document."""
    return bad_files_of(_documents(files, content_col), path_col)


def bad_files_of(parsed: DataFrame, path_col: str = "path") -> DataFrame:
    """``path`` of every invalid file of ``parse_files`` output."""
    return parsed.where(~F.col("_valid")).select(path_col).dropDuplicates([path_col])


def _field(e: Column, key: str, kinds: list[str], cast: str) -> Column:
    member = F.try_variant_get(e, f"$.{key}", "variant")
    return F.when(variant_kind(member).isin(kinds), F.try_variant_get(member, "$", cast))


def people(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``path, position, name, age, id``: one row per person object of every valid file.

    ``position`` is the object's 0-based index in its file and ``id`` a
    version-5 UUID of (path, position), so a rerun gives every person the
    same id.
    """
    return people_of(_documents(files, content_col), path_col)


def people_of(parsed: DataFrame, path_col: str = "path") -> DataFrame:
    """``path, position, name, age, id`` of the people in ``parse_files`` output (valid files only)."""
    docs = parsed
    people_of_valid = F.when(F.col("_valid"), F.col("_elements"))
    exploded = docs.select(F.col(path_col).alias("path"), F.posexplode(people_of_valid).alias("position", "_e"))
    return exploded.select(
        "path",
        F.col("position").cast("int").alias("position"),
        _field(F.col("_e"), "name", ["STRING"], "string").alias("name"),
        _field(F.col("_e"), "age", INTEGER_KINDS, "bigint").alias("age"),
        row_id(F.col("path"), F.col("position")).alias("id"),
    )
