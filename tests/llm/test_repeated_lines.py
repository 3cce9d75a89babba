"""Repeated passages against a search over all runs of lines. All texts are made up for the tests."""

import random

from credence.llm.repeated_lines import remove_repeated_lines


def plain(rows, min_words):
    """Every run of enough words, looked up among all runs that begin earlier."""
    first, gone = {}, {i: set() for i, _ in rows}
    docs = [(i, [s.strip() for s in (t or "").split("\n") if s.strip()]) for i, t in sorted(rows)]
    for i, lines in docs:
        for b in range(len(lines)):
            for e in range(b + 1, len(lines) + 1):
                run = tuple(lines[b:e])
                if sum(len(s.split()) for s in run) >= min_words:
                    j, at = first.setdefault(run, (i, b))
                    if j != i or b >= at + e - b:
                        gone[i] |= set(range(b, e))
    return {i: [s for k, s in enumerate(lines) if k not in gone[i]] for i, lines in docs}


def test_equals_a_search_over_all_runs(spark):
    rng = random.Random(5)
    line = lambda: " ".join(f"w{rng.randrange(30)}" for _ in range(rng.choice([1, 1, 2, 4, 9])))
    passages = [[line() for _ in range(rng.randint(1, 14))] for _ in range(12)]
    rows = []
    for i in range(80):
        parts = [s for _ in range(rng.randint(0, 4)) for s in rng.choice([rng.choice(passages), [line(), line()], [""]])]
        rows.append((i, "\n".join(parts)))
    rows += [(90, rows[3][1]), (91, "a b c\n" * 9), (92, " \n\n"), (93, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: [s.strip() for s in r.text.split("\n") if s.strip()] for r in remove_repeated_lines(df, min_words=10).collect()}
    assert got == plain(rows, 10)


def test_blank_lines_and_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"a\n{passage}\nb", "x"), (2, f"c\n\n{passage}\n\nd", "y"), (3, None, None), (None, passage, "z"), (4, passage, "q"),
            (5, "short line", "r"), (6, "short line", "s"), (7, "new one", "t"), (7, "new one", "t"), (7, "another", "u")]
    df = spark.createDataFrame(rows, "doc_id long, text string, version string")
    got = {(r.doc_id, r.version): (r.text, r.lines_removed) for r in remove_repeated_lines(df).collect()}
    assert got == {(1, "x"): (f"a\n{passage}\nb", 0), (2, "y"): ("c\n\n\nd", 1), (3, None): (None, 0), (None, "z"): (passage, 0),
                   (4, "q"): ("", 1), (5, "r"): ("short line", 0), (6, "s"): ("short line", 0), (7, "t"): ("new one", 0),
                   (7, "u"): ("another", 0)}
    assert remove_repeated_lines(df.where("false")).columns == ["doc_id", "text", "version", "lines_removed"]
    assert remove_repeated_lines(df.where("false")).count() == 0


def test_long_repeats_leave_a_short_plan(spark, capsys):
    # One-word lines need six doubling steps, whose joins must not pile up in one plan.
    text = "\n".join(f"w{i}" for i in range(60))
    out = remove_repeated_lines(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"))
    out.explain("simple")
    assert capsys.readouterr().out.count("Join ") <= 4
    assert {r.doc_id: r.lines_removed for r in out.collect()} == {1: 0, 2: 60}
