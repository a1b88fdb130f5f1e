"""Quality counts against plain Python, and the verdict on small texts."""

from __future__ import annotations

import re
from collections import Counter

from sellwise.llm.quality import judge_quality

PROSE = "the cat of the house is in a garden and it was by the old wall with " + " ".join(f"word{k}" for k in range(60))
TEXTS = ["", None, "a b c a b c a b c", "one line\n\none line\n \nother # $5 <b>", PROSE, "spam and eggs " * 40, "x y \x0b z\r\nz", "é" * 5000, PROSE]


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if seen[w] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    return (*counts, len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_equal_plain_python(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    for k, text in enumerate(TEXTS):
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == _plain(text)
    assert [k for k in rows if rows[k].kept] == [k for k in rows if TEXTS[k] == PROSE]


def test_long_text_without_common_words_is_not_kept(spark):
    """Made-up junk next to made-up prose."""
    prose = [" ".join(f"the cat of house{k}x{j} is in word{j}" for j in range(30)) for k in range(20)]
    junk = [" ".join(f"word{k}x{j}" for j in range(n)) for k, n in enumerate((120, 3000))]
    docs = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    assert {r.doc_id for r in judge_quality(docs).collect() if r.kept} == set(range(20))


def test_no_rows(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
