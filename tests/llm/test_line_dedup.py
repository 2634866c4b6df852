"""Remaining lines against comparing every line with all earlier ones."""

import random
import re

from starloom.llm.line_dedup import MIN_NEAR_CHARS, MIN_NEAR_WORDS, remove_repeated_lines


def one_edit(x, y):
    if max(len(x), len(y)) < MIN_NEAR_WORDS:
        x, y = " ".join(x), " ".join(y)
        if min(len(x), len(y)) < MIN_NEAR_CHARS:
            return False
    elif min(len(x), len(y)) < MIN_NEAR_WORDS:
        return False
    if abs(len(x) - len(y)) > 1:
        return False
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    x, y = sorted((x, y), key=len)
    return any(y[:i] + y[i + 1:] == x for i in range(len(y)))


def brute_force(rows):
    earlier, out = [], {}
    for name, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        kept = []
        for line in (text or "").split("\n"):
            own = re.findall(r"[^\x20\x09-\x0D]+", line)
            if not own or not any(own == other or one_edit(own, other) for other in earlier):
                kept.append(line)
            if own:
                earlier.append(own)
        out[name, text] = None if text is None else "\n".join(kept)
    return sorted(((str(name), out[name, text]) for name, text in rows), key=str)


def sample_rows():
    rng = random.Random(9)
    line = lambda n: [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)]
    known = [line(n) for n in (1, 3, 7, 8, 9, 10, 15, 40, 300) for _ in range(3)]

    def edited():
        own = list(rng.choice(known))
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(own))
            own[at:at + rng.choice([0, 1, 1])] = [] if rng.random() < 0.4 and len(own) > 1 else line(1)
        return rng.choice([" ", "  "]).join(own)

    rows = [(0, None), (1, ""), (2, "\n\n"), (None, edited()), (3, " \n" + edited())]
    rows += [(i, "\n".join(edited() for _ in range(rng.randrange(1, 9)))) for i in range(4, 90)]
    return rows + [(90, rows[20][1]), (90, rows[20][1])]


def test_remaining_lines_equal_a_direct_search(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, 7, "c") for i, t in rows], "doc_id long, text string, pos int, line string").repartition(3)
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    assert sorted(((str(r.doc_id), r.text) for r in got.collect()), key=str) == brute_force(rows)


def test_short_lines_are_compared_by_character(spark):
    lines = ["Copyright 2023 Example Ltd", "Copyright 2024 Example Ltd", "Copyright 2035 Example Ltd", "Step 1", "Step 2", "今天天气很好我们去公园", "今天天气很好我们去花园",
             "今天天气很好我们去公园😀", "a b c d e f g h", "abcdefgh", "abcdefg"]
    text = remove_repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first().text
    assert text.split("\n") == [lines[i] for i in (0, 2, 3, 4, 5, 8, 9, 10)]


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
