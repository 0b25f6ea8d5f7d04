"""Licence names against a plain search of every place, and edited notices."""

import random
import re

from meteoloom.llm import licenses

LOWER = {upper: upper + 32 for upper in range(65, 91)}


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = [(at, template.label) for at in range(len(words)) for template in licenses.TEMPLATES if not template.keys
             if words[at:at + len(template.text.split())] == template.text.split()]
    return len(words), sorted(found)


def test_finds_every_place_of_every_name(spark, odd_texts):
    draw = random.Random(2)
    some = ["MIT", "License", "license", "general", "public", "GNU", "apache", "cc", "by", "nc", "é", "Lizenz", "0", "4", "lesser"]
    texts = [(100 + i, "".join(word + draw.choice(" ,.-\n\x7f") for word in draw.choices(some, k=draw.randrange(60)))) for i in range(300)]
    texts += [(1_000, "mit license " * 2_000), (1_001, "mitlicense"), (1_002, "mit\xa0license"), (1_003, "ends with mit"), (1_004, "license starts")]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string").unionByName(odd_texts, allowMissingColumns=True)
    got = licenses.find_licenses(rows).collect()
    assert len(got) == len(texts) + odd_texts.count()
    for row in got:
        assert (row.licenses.n_words, sorted((one.start, one.label) for one in row.licenses.found)) == plain_places(row.text)
    assert licenses.find_licenses(rows.limit(0)).count() == 0
    assert licenses.find_licenses(odd_texts).selectExpr("sum(size(licenses.found))").first()[0] == 0


def test_notices_may_be_edited_but_keep_their_key_phrases(spark):
    notice = next(template for template in licenses.TEMPLATES if template.keys and template.label == "mit").text
    edited = notice.replace("this software and", "the library and its").replace(" free of charge ", ", free of charge, ")
    without = notice.replace("hereby granted", "hereby not granted")
    texts = ["before it " + notice, "x " * 500 + edited.upper() + " y" * 500, without, " ".join(reversed(notice.split())), notice + " " + notice]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {row.doc_id: [(one.label, one.start) for one in row.licenses.found] for row in licenses.find_licenses(rows).collect()}
    count = len(notice.split())
    assert got[0] == [("mit", 2)] and got[2] == got[3] == [] and got[4] == [("mit", 0), ("mit", count)]
    assert len(got[1]) == 1 and abs(got[1][0][1] - 500) <= count // 8
