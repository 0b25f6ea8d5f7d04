"""Fill-in-the-middle texts against plain slicing, and back to the text."""

import random
from collections import Counter

import regex

from meteoloom.llm import fill_in_middle as fim


def plainly_cut(key, text):
    text = text or ""
    n, (one, two, three, four) = len(text), fim.draws(key, 1)
    low, high = sorted((one % (n + 1), two % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return n, "plain", None, None, text
    if four % 100 < 20:
        return n, "spm", low, high - low, f"<S>{text[high:]}<P>{text[:low]}<M>{text[low:high]}"
    return n, "psm", low, high - low, f"<P>{text[:low]}<S>{text[high:]}<M>{text[low:high]}"


def test_cuts_and_restores_every_text(spark, odd_texts):
    draw = random.Random(1)
    texts = [(100 + i, "".join(draw.choices("ab<PSM> \n漢\U0001f642", k=draw.randrange(40)))) for i in range(300)]
    texts += [(500, "a <M> b"), (501, "<P>"), (502, "<P"), (503, "S><")]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string").unionByName(odd_texts, allowMissingColumns=True)
    found = fim.fill_in_middle(rows)
    assert found.columns == ["doc_id", "text", "made", "licenses", "n_words", "form", "found", "fim"]
    got = found.withColumn("back", fim.restored(found["fim.output"], found["fim.form"])).collect()
    assert len(got) == len(texts) + odd_texts.count()
    for row in got:
        assert tuple(row.fim) == plainly_cut(row.doc_id, row.text) and row.back == (row.text or "")
    assert set(Counter(row.fim.form for row in got)) == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(rows.limit(0)).count() == 0


def test_cuts_fall_between_words(spark):
    text = "the first words, then  more of them\n"
    rows = spark.createDataFrame([(i, text) for i in range(50)] + [(50, " ")], "doc_id bigint, text string")
    for row in fim.fill_in_middle(rows, unit=fim.WORD).collect():
        if row.doc_id == 50:
            assert tuple(row.fim) == (0, "plain", None, None, " ")
            continue
        assert row.fim.n == 7
        if row.fim.form != "plain":
            cuts = {0, len(text), *(match.end() for match in regex.finditer(fim.WORD, text))}
            assert {row.fim.prefix_chars, row.fim.prefix_chars + row.fim.middle_chars} <= cuts


def test_long_texts_are_matched_in_stretches(monkeypatch):
    text = " ".join("w" * (1 + i % 7) for i in range(200))
    for unit in (fim.CHARACTER, fim.WORD):
        units = regex.compile(f"({unit})*", regex.DOTALL)
        whole = list(fim.unit_ends(text, units))
        monkeypatch.setattr(fim, "STRETCH", 50)
        assert list(fim.unit_ends(text, units)) == whole and whole[-1] == len(text)
        monkeypatch.undo()
    assert len(fim.unit_ends("a" * 10, regex.compile("(b)*"))) == 0
