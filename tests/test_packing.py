"""Text columns that move between tasks as one."""

from __future__ import annotations

from ledgerlens.operators.packing import join_texts, pack, unpacked
from ledgerlens.plans import corrections
from ledgerlens.sources.tables import read_table
from tests.conftest import scale_dir

#: Made-up texts that hold the characters which packing itself uses.
TEXTS = [None, "", " ", "a", "a\x00", "a\x00b", "a\x01", "a\x01\x02", "a\x01\x03", "\x00", "\x01", "\x01\x01\x02", "\x02", "é\x00ß", "a\tb"]


def test_packed_texts_come_back_and_sort_as_their_columns(spark):
    rows = [(a, i, b) for i, a in enumerate(TEXTS) for b in TEXTS]
    df = spark.createDataFrame(rows, "a string, n int, b string")
    for keep in ([], ["a"], ["a", "b"]):
        assert sorted(map(repr, pack(df, keep).select(*unpacked(df, keep)).collect())) == sorted(map(repr, df.collect()))
    joined = df.select("a", "b", join_texts(["a", "b"]).alias("j")).collect()
    columns = sorted(joined, key=lambda r: [(t is not None, (t or "").encode()) for t in (r.a, r.b)])
    assert columns == sorted(joined, key=lambda r: r.j.encode())


def shuffled_bytes(df) -> int:
    """Bytes that the exchanges of ``df`` write when it is collected."""
    def below(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return below(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return below(node.plan())
        written = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        return (written.get().value() if written.isDefined() else 0) + sum(
            below(children.apply(i)) for i in range(children.size()))

    df.collect()
    return below(df._jdf.queryExecution().executedPlan())


def test_a_raw_row_takes_little_room_between_tasks(spark):
    raw = read_table(spark, scale_dir("sf0.01"), "txn_raw")
    assert shuffled_bytes(corrections.newest_usable(raw)) < 100 * raw.count()


def test_stored_rows_are_not_broadcast_to_find_changes(spark):
    folder = scale_dir("sf0.001")
    changed = corrections.changed_rows(read_table(spark, folder, "txn_raw"), read_table(spark, folder, "txn_posted"))
    assert "SortMergeJoin" in changed._jdf.queryExecution().executedPlan().toString()
