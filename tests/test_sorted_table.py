"""The sorted keyed table: merges, look-ups, erasure and repair, on small made-up batches."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventfunnel.operators import keyed
from eventfunnel.operators.sorted_table import SortedTable, backlog, owner

MEMBERS = ["4", "42", "421", "42 ", "7", "", "m7", "é"]


def batch(spark, seed: int, events: int = 60):
    rng = random.Random(seed)
    rows = []
    for _ in range(events):
        member, ms = rng.choice(MEMBERS), 1772400000000 + 1000 * seed + rng.randrange(3000)
        name = {"event_name": rng.choice("abc")} if rng.random() < 0.9 else {}
        cells = {"info": {"event_time": str(ms), **name}, **({"meta": {"src": "x"}} if rng.random() < 0.2 else {})}
        keys = [f"{ms}m{member}", f"m{member}{ms}"]
        rows += [(k, seed, cells) for k in (keys if rng.random() < 0.8 else keys[:1])]
    rows += [("neither", seed, {"info": {"event_name": str(seed % 3)}}), rows[0]]
    return spark.createDataFrame(rows, f"rowkey string, written_at long, cells {keyed.CELLS_TYPE}")


def rows_of(df) -> Counter:
    cells = lambda c: tuple(sorted((f, tuple(sorted(q.items()))) for f, q in c.items()))
    return Counter((r.rowkey, r.batch_id, r.written_at, cells(r.cells)) for r in df.collect())


def latest(df) -> Counter:
    return rows_of(keyed.resolve_latest(df).drop("versions"))


def stored(path) -> set[str]:
    return {str(p.relative_to(path)) for p in Path(path).glob("run-*/**/*.parquet")}


def test_merges_keep_the_latest_writes_and_leave_other_files(spark, tmp_path):
    table = SortedTable(spark, str(tmp_path / "t"), file_rows=40, level_runs=2)
    whole, merges, untouched = None, 0, 0
    for n in range(6):
        new = batch(spark, n)
        before = {f.file for f in table.files() if f.level}
        table.append(new, n)
        merges += table.compact()
        untouched += len(before & {f.file for f in table.files()})
        new = new.withColumn("batch_id", F.lit(n).cast("long"))
        whole = new if whole is None else whole.unionByName(new)
    assert merges > 3 and untouched > 0 and max(f.level for f in table.files()) > 1
    assert latest(table.read()) == latest(whole)
    for level in {f.level for f in table.files()} - {0}:  # files of one level never overlap
        ordered = sorted((f.first, f.last) for f in table.files() if f.level == level)
        assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
    lo, hi = "m421772400002000", "m421772400004000"
    found = table.read(lo, hi)
    assert latest(found) == latest(whole.where(F.col("rowkey").between(lo, hi)))
    assert len(found.inputFiles()) < len(table.files()) / 2
    version = table.version()
    table.append(batch(spark, 0), 0)  # delivered again after it was merged
    assert table.version() == version and latest(table.read()) == latest(whole)
    assert table.remove_replaced() == [] and stored(tmp_path / "t") == {f.file for f in table.files()}
    assert latest(table.read()) == latest(whole)


def test_a_batch_delivered_again_replaces_itself(spark, tmp_path):
    table = SortedTable(spark, str(tmp_path / "t"))
    for n in (0, 1, 1):
        table.append(batch(spark, n), n, log_changes=True)
    assert table.read().count() == batch(spark, 0).count() + batch(spark, 1).count()
    log = table.change_log().where("batch_id = 1 and rowkey = 'neither'").collect()
    assert [(r.change, r.old_event_name, r.event_name) for r in log] == [("changed", "0", "1")]


def test_waiting_batches_are_stored_together_with_the_changes_of_each(spark, tmp_path):
    rows = None
    for n in range(9):
        new = batch(spark, n % 3, 20).withColumn("batch_id", F.lit(n).cast("long"))  # keys come again with other names
        new = new.withColumn("cells", F.when(F.lit(n > 5), F.create_map(F.lit("info"), F.create_map(
            F.lit("event_name"), F.lit(str(n))))).otherwise(F.col("cells")))
        rows = new if rows is None else rows.unionByName(new)
    groups = backlog(rows)
    assert 3 < len(groups) < 9 and groups[0] == (0, 0) and groups[-1][1] == 8
    together, single = (SortedTable(spark, str(tmp_path / n), level_runs=2) for n in "ts")
    merges = 0
    for first, last in groups + groups[-1:]:  # the last group is delivered again
        together.append(rows.where(F.col("batch_id").between(first, last)), last, log_changes=True, first_id=first)
        merges += together.compact()
    for n in range(9):
        single.append(rows.where(F.col("batch_id") == n), n, log_changes=True)
    assert merges > 1 and latest(together.read()) == latest(rows)
    log = Counter(map(tuple, together.change_log().collect()))
    assert log == Counter(map(tuple, single.change_log().collect()))
    assert {c for _, _, c, _, _ in log} == {"new", "changed"} and max(log.values()) == 1


def test_many_waiting_batches_need_few_writes(spark):
    groups = backlog(spark.range(7000).selectExpr("id div 10 as batch_id"))
    assert len(groups) < 20
    assert [a for a, _ in groups] == [0, *[b + 1 for _, b in groups[:-1]]] and groups[-1][1] == 699


def test_erased_members_are_in_no_file(spark, tmp_path):
    table = SortedTable(spark, str(tmp_path / "t"), file_rows=50, level_runs=3)
    for n in range(5):
        table.append(batch(spark, n), n)
        table.compact()
    before, levels = table.read(), {f.level for f in table.files()}
    want = rows_of(before.where(~F.coalesce(owner().isin("42", "7", ""), F.lit(False))))
    old = SortedTable(spark, table.path).read()  # a reader that came before the erasure
    assert table.erase(["42", "7", "", "nobody"]) > 0
    assert rows_of(table.read()) == want and rows_of(old) == rows_of(before)
    assert {f.level for f in table.files()} == levels != {0}
    assert table.remove_replaced() == []
    everything = spark.read.schema(before.schema).option("recursiveFileLookup", "true").parquet(
        *[str(p) for p in Path(table.path).glob("run-*")])
    assert rows_of(everything) == want
    version = table.version()
    assert table.erase(["42", "7"]) == 0 and table.version() == version
    # files of an earlier run are not this object's to delete
    again = SortedTable(spark, table.path)
    assert again.erase(["4"]) > 0 and set(again.remove_replaced()) == set(again.replaced()) != set()


def test_owner_of_a_key(spark):
    ms = "1772400000000"
    keys = {f"m42{ms}": "42", f"{ms}m42": "42", f"m{ms}": "", f"{ms}m": "", f"m4\n{ms}": "4\n", f"{ms}mm1{ms}": f"m1{ms}",
            f"m{ms}\n": None, f"{ms}x42": None, "": None, f"{ms[:-1]}m42": None, "m42": None, f"M42{ms}": None}
    df = spark.createDataFrame([(k,) for k in keys], "rowkey string")
    assert {r.rowkey: r.o for r in df.select("rowkey", owner().alias("o")).collect()} == keys


def test_repair_gives_both_keys_the_later_write(spark, tmp_path):
    table = SortedTable(spark, str(tmp_path / "t"))
    for n in range(2):
        table.append(batch(spark, n), n)
    # the later batch knows some events under the member's key only, and by another name
    other = F.lit("z").alias("value")
    table.append(batch(spark, 0).where("rowkey like 'm4%'").withColumn("cells", F.create_map(
        F.lit("info"), F.create_map(F.lit("event_name"), other))), 2)
    before = {r.rowkey: r for r in keyed.resolve_latest(table.read()).collect()}
    repairs = {r.rowkey: r.repair for r in table.repair().collect()}
    after = {r.rowkey: r for r in keyed.resolve_latest(table.read()).collect()}
    assert repairs.keys() == after.keys() >= before.keys() and {*repairs.values()} == {"added", "changed", "kept"}
    order = lambda r: (r.batch_id, r.cells["info"].get("event_name") or "", r.written_at)
    for key, row in after.items():
        if key == "neither":
            continue
        twin = key[14:] if key[0] != "m" else key[1:-13]
        digits = key[:13] if key[0] != "m" else key[-13:]
        pair = [f"m{twin}{digits}", f"{digits}m{twin}"]
        assert order(after[pair[0]]) == order(after[pair[1]]) == max(order(before[k]) for k in pair if k in before)
        had = before.get(key)
        name = lambda r: r.cells["info"].get("event_name")
        assert repairs[key] == ("added" if had is None else "changed" if name(had) != name(row) else "kept")
    assert {*[r.repair for r in table.repair().collect()]} == {"kept"}
    assert orphans(table) == 0


def orphans(table) -> int:
    return keyed.orphan_rows(table.read()).where("member <> '\\n'").count()


def test_a_second_writer_is_refused(spark, tmp_path):
    a, b = SortedTable(spark, str(tmp_path / "t")), SortedTable(spark, str(tmp_path / "t"))
    version = b.version()
    a.append(batch(spark, 0), 0)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        b._publish(version, [])
