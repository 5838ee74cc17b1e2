from basketry.llm.line_dedup import drop_repeated_lines
from tests.llm.common import WORD, docs_of, empty


def by_hand(texts):
    """Lines removed from each text, given in order of id."""
    seen, out = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            if WORD.search("".join(window)):
                if window in seen:
                    gone.update((i, i + 1, i + 2))
                seen.add(window)
        out.append(None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


TEXTS = ["a\nb\nc\nd", "x\nb\nc\nd\ny", None, "", "a\nb", "a\nb\nc\nd", "q\nq\nq\nq\nq\nr", "\n\n\n\n", "p\n\n\n\n\nz",
         "1\n2\n3\n4\n5", "0\n2\n3\n4\n5\n6", "b\nc\nd", "long " * 5000 + "\nb\nc\nd"]


def test_equals_sequential_scan(spark):
    out = drop_repeated_lines(docs_of(spark, TEXTS), into="removed")
    assert out.columns == ["doc_id", "text", "source", "hash", "row", "removed"]
    assert [r.text for r in out.orderBy("doc_id").collect()] == by_hand(TEXTS)


def test_equal_rows_and_unnamed_rows(spark):
    one, two = (1, "a\nb\nc", "s", 0, "x"), (None, "a\nb\nc\nend", "s", 0, "x")
    docs = spark.createDataFrame([one, one, two, two], "doc_id bigint, text string, source string, hash int, row string")
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == ["a\nb\nc", "a\nb\nc", "end", "end"]
    assert drop_repeated_lines(empty(spark)).count() == 0


def test_passages_within_lines(spark):
    # Made-up sentences of six words each.
    a, b, c, d, e = (f"{x} went to the {x} market." for x in ("Ann", "Bob", "Cleo", "Dan", "Eve"))
    long = " ".join(f"word{i}" for i in range(60))
    texts = [f"{a} {b} {c} {d}", f"{e} {b} {c} {d} Then home.\nEnd", f"{e}\n{a}\n{b} {c}\nEnd", f"Start\n{long}", f"{long}\nOther",
             "No. Not so. Yes. More", "No. Not so. Yes. Less", f"{e} {a} {d}"]
    rows = drop_repeated_lines(docs_of(spark, texts), into="removed").orderBy("doc_id").collect()
    assert [(r.text, r.removed) for r in rows] == [
        (texts[0], 0), (f"{e} Then home.\nEnd", 1), (f"{e}\nEnd", 2), (texts[3], 0), ("Other", 1), *((t, 0) for t in texts[5:])]
