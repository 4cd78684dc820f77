"""Jobs over JSON files of people (``person_files``, one row per file).

The people of all valid files are landed in a keyed table keyed on a stable
id; the projections, filters and counts run on the parsed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.people import bad_files, bad_files_of, parse_files, people, people_of
from rivulet.session import run_dir
from rivulet.sources.keyed import KeyedTable
from rivulet.sources.tables import read_table


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return people(read_table(spark, base_dir, "person_files"))


def people_bad_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that are not one strict JSON array of objects or lone object, for quarantine."""
    return bad_files(read_table(spark, base_dir, "person_files"))


def people_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The name of every person, unchanged; null when missing."""
    return _people(spark, base_dir).select("name")


def people_age_plus_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person's name and age one year on (null age stays null)."""
    return _people(spark, base_dir).select("name", F.try_add("age", F.lit(1)).alias("age_plus_one"))


def people_over_21(spark: SparkSession, base_dir: str) -> DataFrame:
    """People strictly older than 21; unknown ages are dropped."""
    return _people(spark, base_dir).where(F.col("age") > 21).select("age", "name")


def people_count_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """People per age, unknown age as a group of its own."""
    return _people(spark, base_dir).groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def land_people(
    spark: SparkSession, base_dir: str, table: KeyedTable, version: int = 0, quarantine_path: str | None = None
) -> None:
    """Parse every file once, upsert its people into ``table`` (keyed on ``id``) as ``version``.

    With ``quarantine_path`` the paths of files that do not parse are written
    there (replacing the folder) instead of failing the load.
    """
    parsed = parse_files(read_table(spark, base_dir, "person_files")).persist()
    try:
        table.upsert(people_of(parsed).select("age", "name", "id"), version=version)
        if quarantine_path:
            bad_files_of(parsed).write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()


def people_json_to_keyed_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """People of all valid files landed in a keyed table on their stable id, read back.

    The ids depend only on file path and position, so rerunning the load
    into the same table (``table_path``) replaces rows instead of adding any.
    Files that do not parse are listed in ``<table>_bad_files``.
    """
    root = table_path or f"{run_dir(spark, 'people')}/table"
    table = KeyedTable(spark, keys=["id"], path=root)
    land_people(spark, base_dir, table, version=_next_version(table), quarantine_path=f"{root}_bad_files")
    return table.read().select("age", "name", "id")


def _next_version(table: KeyedTable) -> int:
    """A version above every one already written to ``table`` (0 for a new table)."""
    spark = table.spark
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table.path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    versions = [int(name.split("=", 1)[1]) for name in names if name.startswith("version=")]
    return max(versions, default=-1) + 1


def preview(rows: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows by name then age (nulls first), numbered from 1.

    Sorting then limiting plans as a top-n per task merged on one task, so at
    most ``n`` rows per task cross the network.
    """
    order = [F.col("name").asc_nulls_first(), F.col("age").asc_nulls_first()]
    top = rows.select("name", "age").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "name", "age")


def people_keyed_table_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first twenty rows of the people keyed table in (name, age) order."""
    return preview(people_json_to_keyed_table(spark, base_dir))


# DuckDB SQL: the people of every valid file, one row per object.
PEOPLE_ROWS_SQL = """
WITH docs AS (SELECT path, content::JSON AS j FROM person_files WHERE json_valid(content)),
files AS (
  SELECT path, CASE WHEN json_type(j) = 'OBJECT' THEN [j]
                    WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') END AS es
  FROM docs),
valid AS (
  SELECT path, es FROM files
  WHERE es IS NOT NULL AND coalesce(list_bool_and(list_transform(es, lambda e: json_type(e) = 'OBJECT')), true)),
people AS (SELECT path, unnest(es) AS e FROM valid)
SELECT path,
       CASE WHEN json_type(e -> '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS name,
       CASE WHEN json_type(e -> '$.age') IN ('BIGINT', 'UBIGINT') THEN (e ->> '$.age')::BIGINT END AS age
FROM people
"""

PEOPLE_NAMES_SQL = f"SELECT name FROM ({PEOPLE_ROWS_SQL})"
PEOPLE_AGE_PLUS_ONE_SQL = f"SELECT name, age + 1 AS age_plus_one FROM ({PEOPLE_ROWS_SQL})"
PEOPLE_OVER_21_SQL = f"SELECT age, name FROM ({PEOPLE_ROWS_SQL}) WHERE age > 21"
PEOPLE_COUNT_BY_AGE_SQL = f"SELECT age, count(*)::BIGINT AS count FROM ({PEOPLE_ROWS_SQL}) GROUP BY age"

PEOPLE_BAD_FILES_SQL = f"""
SELECT path FROM person_files WHERE path NOT IN (SELECT DISTINCT path FROM ({PEOPLE_ROWS_SQL}))
  AND NOT coalesce(json_type(try_cast(content AS JSON)) = 'ARRAY'
                   AND json_array_length(try_cast(content AS JSON)) = 0, false)
"""
