"""People-file jobs: DuckDB SQL, a Python json brute force, stable ids and reruns."""

from __future__ import annotations

import json
import uuid

import pytest
from oracle import assert_same, duck

from rivulet.functions.ids import ROW_ID_NAMESPACE
from rivulet.operators.people import bad_files, people
from rivulet.plans import people as jobs

CASES = [
    ("people_names", jobs.PEOPLE_NAMES_SQL),
    ("people_age_plus_one", jobs.PEOPLE_AGE_PLUS_ONE_SQL),
    ("people_over_21", jobs.PEOPLE_OVER_21_SQL),
    ("people_count_by_age", jobs.PEOPLE_COUNT_BY_AGE_SQL),
    ("people_bad_files", jobs.PEOPLE_BAD_FILES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, base), duck(base), sql)


def _reject_constant(text):
    raise ValueError(text)


def _python_people(files):
    """Brute force with Python's strict json module (made-up files below)."""
    out, bad = [], []
    for path, content in files:
        try:
            doc = json.loads(content, parse_constant=_reject_constant)
        except ValueError:
            bad.append(path)
            continue
        items = [doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else None
        if items is None or not all(isinstance(x, dict) for x in items):
            bad.append(path)
            continue
        for pos, item in enumerate(items):
            name = item.get("name") if isinstance(item.get("name"), str) else None
            age = item.get("age")
            age = age if isinstance(age, int) and not isinstance(age, bool) else None
            out.append((path, pos, name, age))
    return sorted(out, key=repr), sorted(bad)


def test_against_python_json(spark):
    # Made-up files covering every shape the loader must accept or reject.
    files = [
        ("a", '[{"name": "Ann", "age": 30}, {"name": " Bo ", "age": null}, {"age": 21}]'),
        ("b", '{"name": "Solo", "age": 19}'),
        ("c", '[{"name": "Cut", "age": 3}, {"na'),
        ("d", "[{'name': 'Single'}]"),
        ("e", '[{"name": "Trail"}] x'),
        ("f", "[]"),
        ("g", '[{"name": "Ok"}, 5]'),
        ("h", '"just text"'),
        ("i", '[{"name": "Émile😀", "age": 99}]  \n'),
        ("j", '[{"name": "Dup", "age": 1}, {"name": "Dup", "age": 1}]'),
        ("k", '[{"name": "Z"}]]'),
    ]
    df = spark.createDataFrame(files, "path string, content string")
    want_rows, want_bad = _python_people(files)
    got_rows = sorted(((r.path, r.position, r.name, r.age) for r in people(df).collect()), key=repr)
    got_bad = sorted(r.path for r in bad_files(df).collect())
    assert got_rows == want_rows
    assert got_bad == want_bad


def test_ids_are_uuid5_of_path_and_position(spark):
    df = spark.createDataFrame([("x/y.json", '[{"name": "A"}, {"name": "B"}]')], "path string, content string")
    rows = people(df).orderBy("position").collect()
    for r in rows:
        name = f"{len(r.path)}:{r.path}|{len(str(r.position))}:{r.position}"
        assert r.id == str(uuid.uuid5(ROW_ID_NAMESPACE, name))
    assert len({r.id for r in rows}) == 2


def test_rerun_adds_no_rows(spark, sf_mid):
    import tempfile

    path = tempfile.mkdtemp(prefix="people-table-") + "/table"
    first = sorted(jobs.people_json_to_keyed_table(spark, sf_mid, table_path=path).collect(), key=lambda r: r.id)
    second = sorted(jobs.people_json_to_keyed_table(spark, sf_mid, table_path=path).collect(), key=lambda r: r.id)
    parsed = jobs.people_names(spark, sf_mid).count()
    assert first == second and len(second) == parsed
    assert len({r.id for r in second}) == parsed


def test_preview_is_first_twenty_by_name_then_age(spark, sf_mid):
    got = [(r.position, r.name, r.age) for r in jobs.people_keyed_table_preview(spark, sf_mid).collect()]
    rows = sorted(((r.name, r.age) for r in jobs._people(spark, sf_mid).collect()),
                  key=lambda t: (t[0] is not None, (t[0] or "").encode(), t[1] is not None, t[1] or 0))
    assert [(n, a) for _, n, a in sorted(got)] == rows[:20]
    assert [p for p, _, _ in sorted(got)] == list(range(1, 21))


def test_landing_quarantines_bad_files(spark, sf_mid):
    import tempfile

    path = tempfile.mkdtemp(prefix="people-q-") + "/table"
    jobs.people_json_to_keyed_table(spark, sf_mid, table_path=path)
    quarantined = sorted(r.path for r in spark.read.parquet(f"{path}_bad_files").collect())
    assert quarantined == sorted(r.path for r in jobs.people_bad_files(spark, sf_mid).collect())
    assert quarantined
