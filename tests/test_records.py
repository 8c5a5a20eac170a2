"""City spellings, account documents, skipped parts of stories and linked tables. The names and links here are made up."""

import json

import pytest
from conftest import assert_same, data_dir, duck

from cinelytics.operators import exports, spelling, stories
from cinelytics.plans import storage
from cinelytics.schema import schema_of
from cinelytics.sources import linked
from cinelytics.sources.tables import Tables


def test_city_spellings(spark):
    cities = ["Bogotá"] * 3 + ["bogota"] * 2 + ["Bogota\u0301", " BOGOTÁ \t", "Cali", "cali", "Santa  Marta", "Santa Marta", "", "\u00a0\u3000", None]
    got = {r.city: (r.standard_city, r.accounts) for r in spelling.city_spellings(spark.createDataFrame([(c,) for c in cities], "city string")).collect()}
    assert got == {
        "Bogotá": ("Bogotá", 3), "bogota": ("Bogotá", 2), "Bogota\u0301": ("Bogotá", 1), " BOGOTÁ \t": ("Bogotá", 1), "Cali": ("Cali", 1),
        "cali": ("Cali", 1), "Santa  Marta": ("Santa Marta", 1), "Santa Marta": ("Santa Marta", 1),
    }


def test_standard_cities_stay(spark, odd):
    t = Tables.load(spark, odd)
    change = spelling.standardize_cities(t)
    assert change.tables["users"].count() == t.users.count()
    again = spelling.city_spellings(change.tables["users"])
    assert again.count() > 0 and again.where("city <> standard_city").isEmpty()


def test_account_documents(spark, small, tmp_path):
    t = Tables.load(spark, small)
    records = exports.account_records(t, t.users.limit(3).select("email")).cache()
    exports.write_documents(records, f"{tmp_path}/documents")
    lines = spark.read.text(f"{tmp_path}/documents").collect()
    assert len(lines) == records.count() > 3 and len({r.user_id for r in lines}) == records.select("user_id").distinct().count()
    for line in lines:
        entry = json.loads(line.value)
        assert list(entry["record"]) == schema_of(entry["table"]).fieldNames()
        owner = entry["record"].get("user_id", entry["record"].get("reporter_id"))
        assert owner in (None, line.user_id)


def test_order_of_titles(spark, small):
    """Chains, a loop and links that say nothing, against a search from every title."""
    t = Tables.load(spark, small)
    ids = sorted(r.content_id for r in t.content.select("content_id").collect())[:14]
    chain = [(b, a, "sequel") for a, b in zip(ids[:7], ids[1:7])] + [(ids[7], ids[0], "prequel")]
    links = chain + [(ids[8], ids[9], "prequel"), (ids[9], ids[10], "prequel"), (ids[10], ids[8], "prequel"), (ids[10], ids[11], "prequel")]
    links += [(ids[12], ids[13], "remake"), (ids[12], -1, "sequel"), (ids[12], ids[12], "sequel")]
    after = {}
    for source, target, kind in links:
        if kind != "remake" and target in ids and source != target:
            first, second = (target, source) if kind == "sequel" else (source, target)
            after.setdefault(first, set()).add(second)
    want = set()
    for start in ids:
        reached, front = set(), [start]
        while front:
            new = after.get(front.pop(), set()) - reached
            reached |= new
            front += new
        want |= {(start, end) for end in reached if end != start}
    frame = spark.createDataFrame(links, "source_id long, target_id long, link_type string")
    assert {tuple(r) for r in stories.titles_before(frame, t.content).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_linked_tables(spark, scale):
    root = data_dir(scale)
    assert_same(storage.load_linked_tables(spark, root), duck(root), linked.LOAD_LINKED_TABLES_SQL)
    stored = storage.service_tables(spark, root)
    for name, rules in linked.LINKED_RULES.items():
        rows = stored.read(name)
        for column, table in rules.references.items():
            parents = stored.read(table) if table in linked.LINKED_RULES else Tables.load(spark, root).table(table)
            key = parents.columns[0]
            assert rows.where(f"{column} is not null").join(parents, rows[column] == parents[key], "left_anti").isEmpty()


def test_linked_tables_without_a_stored_row(spark, small, tmp_path):
    t = Tables.load(spark, small)
    folders, aside = linked.load_linked_tables(t.with_tables(content=t.content.limit(0)), str(tmp_path))
    assert spark.read.schema(schema_of("seasons")).parquet(*folders["seasons"]).isEmpty()
    assert aside.where("table_name = 'seasons'").count() == t.once("seasons").count()
    assert not spark.read.parquet(*folders["plays"]).where("episode_id is null").isEmpty()
