"""Corpus operators on small rows made up for these tests, compared with
brute-force versions, exact round trips or held-out accuracy."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meteoloom.llm import (bpe, decontamination, hidden_markov, language, near_duplicates, personal_data, quality,
                           sharding, top_k, transducer, url_trust)

RANDOM = random.Random(3)
SYLLABLES = {"en": "the ing er on th wh ly".split(), "de": "sch ung ein ich tz keit ü".split()}


def prose(count: int, lang: str = "en", most: int = 4) -> str:
    return " ".join("".join(RANDOM.choices(SYLLABLES[lang], k=RANDOM.randint(1, most))) for _ in range(count))


ODD_TEXTS = [(1, None, "x"), (2, "", "x"), (3, "  \n ", "x"), (4, "one", None), (5, "w" * 30_000, "x"), (6, prose(20_000), "x"),
             (7, "é ü 漢字 \U0001f642", "x"), (7, "é ü 漢字 \U0001f642", "x"), (None, "no id", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated rows, with an extra column whose
    name operators use themselves."""
    return spark.createDataFrame(ODD_TEXTS, "doc_id bigint, text string, score string").coalesce(2).cache()


def test_slots_are_shared_evenly_and_mostly_stay(spark, odd):
    names = [f"s{i}" for i in range(7)]
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if b != 6) < 0.5 * 1009
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)
    placed = sharding.place(odd, "doc_id", names, 1009).collect()
    assert len(placed) == len(ODD_TEXTS) and len({r.shard for r in placed if r.doc_id == 7}) == 1
    assert all(r.shard == names[before[r.slot]] for r in placed)
    again = sharding.place(odd.selectExpr("*", "'own' AS slot", "1 AS shard"), "doc_id", names, 1009)
    assert again.columns == ["doc_id", "text", "score", "slot", "shard"] and again.where("shard = 'own'").count() == 0
    assert {(r.doc_id, r.slot, r.shard) for r in again.collect() if r.doc_id} == {(r.doc_id, r.slot, r.shard) for r in placed if r.doc_id}


def test_personal_data_matches_plain_patterns(spark):
    texts = ["mail a.b@c.de.f, then x@y", "10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (988) 555-2485 or +12", "IBAN DE89 3704 0044 0532 0130 00.", "a@b.c@d.e.f", None, "", "é\U0001f642 a@b.cd",
             "7" * 50_000, "a" * 50_000, "1.2.3." * 300]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, digits[::-1]))) % 10 == 0

    def good(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": kind == "ip" and all(len(p) < 20 and int(p) < 256 for p in match.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in personal_data.find_personal_data(rows).collect():
        text = row.text or ""
        slow = (len(text) > 10_000)
        wanted = [(k, m.start(), m.end()) for k, p in patterns.items() if not (slow and k == "email")
                  for m in re.finditer(p, text) if good(k, m[0])]
        assert [(f.kind, f.start, f.end) for f in row.findings if f.kind in patterns] == wanted, row.doc_id
    clean = [r.text for r in personal_data.redact(rows).orderBy("doc_id").collect()]
    assert clean[0] == "mail [EMAIL], then x@y" and clean[4] == "IBAN [IBAN]." and clean[6] is None and clean[8] == "é\U0001f642 [EMAIL]"


def test_account_numbers_end_where_their_country_says(spark):
    """Published sample numbers in sentences made up for this test."""
    one, two = "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19"
    texts = [f"{one} Thanks", f"pay {one} 12 euros", f"{one} BIC COBADEFF", f"{two} {one} A", "SE12 DE89 3704 0044 0532 0130 00 B",
             f"{one}1", f"{one[:-1]}1 Thanks", "NO93 8601 1117 947 X"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.text for r in personal_data.redact(rows).orderBy("doc_id").collect()] == [
        "[IBAN] Thanks", "pay [IBAN] 12 euros", "[IBAN] BIC COBADEFF", "[IBAN] [IBAN] A", "SE12 [IBAN] B", *texts[5:7], "[IBAN] X"]


def test_rules_and_trust(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.example.com/en/x?q", None), (2, "https://www.example.com/en/", ""), (3, "http://b.net/es/1", ""), (4, None, None),
         (5, "nothing", ""), (6, "http://b.net/es/2", ""), (7, "http://b.net/de/", ""), (8, "http://c.org", '<a href="http://b.net/de/">'),
         (9, "http://d.org/#://", "")], "page_id int, url string, html string")
    got = {r.page_id: r for r in url_trust.judge_pages(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(1, 6)] == [
        ("a.example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("b.net", "/es/1", "net/es/", "block"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert got[7].verdict == "block"  # its host is mostly blocked
    assert got[8].verdict == "block"  # it leads to that host
    assert (got[9].host, got[9].path, got[9].verdict) == ("d.org", "/", "allow")


def test_benchmark_items_are_found(spark, odd):
    items = [prose(n) for n in (12, 30, 60)] + ["too short", None]
    changed = items[2].split()
    changed[-1] = "other"
    docs = [(10, f"{prose(50)} {items[0].upper()}! {prose(9)}"), (11, items[1]), (12, " ".join(changed) + " " + prose(40)),
            (13, prose(80)), (14, " ".join(items[1].split()[:12]) + prose(30)), (15, "too short")]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string").unionByName(odd.drop("score"))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    for part in (200_000, 10):
        found = decontamination.find_items(rows, benchmark, item_shingles=part).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(10, 0), (11, 1), (12, 2)}
    assert {r.doc_id for r in decontamination.drop_contaminated(rows, benchmark).collect()} >= {None, 1, 2, 13, 14, 15}
    assert decontamination.find_items(rows, benchmark.limit(0)).count() == 0


def test_hidden_markov_scores(spark, odd):
    docs = [(i, prose(60, "en" if i % 2 else "de", most=2)) for i in range(100, 400)]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string").unionByName(odd.drop("score"))
    got = hidden_markov.score_texts(rows, F.col("doc_id") % 5 != 1, states=2, rounds=6).collect()
    tokens = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower() if (t or "").isascii() else t), None])
              for i, t in [*docs, *[(i, t) for i, t, _ in ODD_TEXTS]]]
    counts = Counter(w for i, own in tokens if i is not None and i % 5 != 1 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    wanted = sorted((str(i), len(own), sum(counts[w] > 0 for w in own), round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own), 4))
                    for i, own in tokens)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == wanted
    held = [r for r in got if r.held_out and r.doc_id and r.doc_id >= 100]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_forward_recursion_is_exact():
    import pyarrow as pa
    draw = np.random.default_rng(1)
    emit, move, start = draw.random((5, 2)).astype(np.float32), np.array([[.7, .3], [.2, .8]]), np.array([[.6, .4], [.5, .5]])
    zero = np.zeros(5)
    batch = pa.record_batch([pa.array([np.array([0, 3, 1], np.uint16).tobytes(), np.array([4], np.uint16).tobytes()])], ["symbols"])
    out = next(hidden_markov.forward(iter([batch]), hidden_markov.Model(start, move, emit), hidden_markov.Vocabulary(zero, zero, zero, zero)))
    paths = sum(start[0, a] * emit[0, a] * move[a, b] * emit[3, b] * move[b, c] * emit[1, c] for a in (0, 1) for b in (0, 1) for c in (0, 1))
    assert np.allclose(out.column("score").to_numpy(), np.log10([paths, start[0] @ emit[4]]))


def test_near_duplicates(spark, odd):
    base = prose(300).split()
    near = [*base[:150], "changed", *base[151:]]
    far = [*base[:150], *prose(150).split()]
    docs = [(20, " ".join(base)), (21, " ".join(near)), (22, " ".join(far)), (23, " ".join(base)), (24, prose(300)), (25, prose(3))]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string").unionByName(odd.drop("score"))
    got = {r.doc_id: r.class_id for r in near_duplicates.find_classes(rows).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 20: 20, 21: 20, 22: 22, 23: 20, 24: 24, 25: 25}
    assert near_duplicates.find_classes(rows.limit(0)).count() == 0


def test_a_chain_of_small_edits_is_one_class(spark):
    """Neighbours are alike, the ends are not, and a third of all rows share a passage with little else in common."""
    words, chain = prose(200).split(), []
    for step in range(16):
        words[step * 12] = f"edit{step}"
        chain.append((step, " ".join(words)))
    passage = prose(60)
    others = [(100 + k, f"{prose(60)} {passage}") for k in range(8)]
    got = {r.doc_id: r.class_id for r in near_duplicates.find_classes(spark.createDataFrame(chain + others, "doc_id bigint, text string")).collect()}
    assert got == {i: 0 if i < 100 else i for i, _ in chain + others}


def test_all_links_of_a_crowded_group_are_found(spark):
    """Edited copies of one text, some like a few others only, have the classes that comparing all pairs gives."""
    import pyarrow as pa
    draw, base = random.Random(8), prose(150).split()
    texts = []
    for k in range(240):
        words = list(base)
        for at in draw.sample(range(150), k % 12):
            words[at] = f"edit{draw.randrange(3)}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    made = near_duplicates.weighted_shingles(pa.array(texts), *near_duplicates.word_weights(rows.select("text")))
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and max(near_duplicates.similarity(made, i, made, j)) >= near_duplicates.SIMILAR:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert 1 < len(set(label)) < len(texts)
    assert {r.doc_id: r.class_id for r in near_duplicates.find_classes(rows).collect()} == dict(enumerate(label))


def test_links_of_a_crowded_group_grow_with_its_texts(spark, monkeypatch):
    """A group of many texts, some of them nearly alike, makes about as many rows as it has texts, not as it has pairs.
    Dealt over several tasks, it gives the same classes."""
    draw, base = random.Random(8), prose(150).split()
    texts = []
    for k in range(240):
        words = list(base)
        for at in draw.sample(range(150), k % 12):
            words[at] = f"edit{draw.randrange(3)}"
        texts.append((k, " ".join(words)))
    rows, linked = spark.createDataFrame(texts, "doc_id bigint, text string"), near_duplicates._linked
    found = []
    for room, calls in ((near_duplicates.ROOM, 1), (12_000, 2)):
        made = []
        monkeypatch.setattr(near_duplicates, "ROOM", room)
        monkeypatch.setattr(near_duplicates, "_linked", lambda *given, made=made: made.append(linked(*given)) or made[-1])
        found.append({r.doc_id: r.class_id for r in near_duplicates.find_classes(rows).collect()})
        assert len(made) == calls
        assert sum(links.distinct().count() for links in made) < 10 * len(texts)
    assert found[0] == found[1]
    assert 1 < len(set(found[0].values())) < len(texts)


def test_an_id_with_two_texts_links_both(spark):
    one, two = prose(100), prose(100)
    docs = [(5, one), (5, two), (6, one + " more"), (7, two + " more")]
    got = near_duplicates.find_classes(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(5, 5, 2), (5, 5, 2), (6, 5, 2), (7, 5, 2)]


def test_transducer_finds_its_words_alone(tmp_path):
    words = sorted({prose(1, "de").encode() for _ in range(3_000)})
    transducer.compile_lexicon(words, tmp_path / "lexicon")
    asked = [*words, b"", b"nothing", b"sch" * 40]
    end = np.cumsum([len(w) for w in asked])
    found = transducer.Lexicon(str(tmp_path / "lexicon")).find(np.frombuffer(b"".join(asked), np.uint8), end - [len(w) for w in asked], end)
    assert found.tolist() == [*range(len(words)), -1, -1, -1]


def test_bpe_equals_the_library(spark, odd):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)
    library = Tokenizer.from_file(path)
    more = spark.createDataFrame([(50, "Don't<|endoftext|>STOP a b ΣΑΣ İx"), (51, "12345 \x00 ﬁ é")], "doc_id bigint, text string")
    rows = odd.drop("score").unionByName(more)
    for most in (bpe.FREQUENT, 0):
        found = bpe.encode(rows, path, most=most)
        for row in found.withColumn("back", bpe.decoded(F.col("ids"), path)).collect():
            ids = library.encode(row.text or "", add_special_tokens=False).ids
            assert row.ids == ids and row.back == library.decode(ids, skip_special_tokens=False)


def test_a_lexicon_word_is_found_in_any_place_of_a_sentence(tmp_path):
    """Capitals and closing marks leave nothing to the merges, and special tokens keep their own capitals."""
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER), encoding="utf-8") as file:
        content = file.read()
    words = [b"!", b",", b".", b"5", b"another", b"word"]
    transducer.compile_lexicon(words, tmp_path / "lexicon")
    ids = bpe.Merger(content).encode_words([word.decode() for word in words])
    bounds = np.append(0, np.cumsum([len(own) for own in ids]))
    encoder = bpe.Encoder(content, str(tmp_path / "lexicon"), np.array(sum(ids, []), np.int32), np.append(bounds, 0))
    merged, merge = [], encoder.merger.encode_words
    encoder.merger.encode_words = lambda given: merged.extend(given) or merge(given)
    special = next(iter(encoder.merger.special))
    texts = ["Another word, WORD. 5! word .", "", f"{special}. {special.upper()}! É. it's. word.. a.b, ?!"]
    library = Tokenizer.from_str(content)
    assert encoder.encode(pa.array(texts[:2])).to_pylist() == [library.encode(text, add_special_tokens=False).ids for text in texts[:2]]
    assert merged == []
    assert encoder.encode(pa.array(texts)).to_pylist() == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_quality_learns_from_good_and_unlabelled(spark, odd):
    good = [(i, prose(80)) for i in range(1_000, 1_300)]
    bad = [(i, " ".join(w.upper() + "!!" for w in prose(80).split())) for i in range(2_000, 2_100)]
    docs = spark.createDataFrame(good + bad, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 2_000)) for i, _ in good + bad if i % 2], "doc_id bigint, quality int")
    model = quality.learn(docs, labels)
    right = [r.predicted == int(r.doc_id < 2_000) for r in quality.score_quality(docs, model).where("doc_id % 2 = 0").collect()]
    assert sum(right) > 0.95 * len(right)
    scored = quality.score_quality(odd, model).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(docs, quality.learn(docs, labels.limit(0))).count() == 400


def test_languages(spark, odd):
    rows = [(i, prose(30, lang), lang) for i in range(60) for lang in ("en", "de")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    names, prototypes = language.learn_prototypes(docs.where("doc_id % 3 <> 1"))
    found = language.identify(docs.where("doc_id % 3 = 1"), names, prototypes).collect()
    assert names == ["de", "en"] and sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    got = {r.doc_id: r for r in language.identify(odd, names, prototypes).collect()}
    assert got[1].lang_pred == got[2].lang_pred == got[3].lang_pred == "und" and got[6].lang_pred == "en"
    assert language.learn_prototypes(docs.limit(0))[0] == []


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(0, 0.2, 6).round(1).tolist() for i in range(300)}  # rounded, so that scores tie
    rows = [*vectors.items(), (0, vectors[0]), (900, None), (901, [None] * 6), (902, [float("nan")] * 6), (None, vectors[1])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = sorted(tuple(r) for r in top_k.nearest(table, F.col("id") % 100 == 0, k=5).collect())
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    wanted = []
    for q in (0, 100, 200):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == wanted
    assert top_k.nearest(table.limit(0), F.col("id") == 0).count() == 0
    mixed = table.unionByName(spark.createDataFrame([(1_000, [1.0, 0.0]), (1_001, [0.5, 9.0]), (1_100, [2.0, 0.0])], "vec_id bigint, embedding array<double>"))
    short = [(1_000, 1, 1_100, 2 * 1_024**2), (1_000, 2, 1_001, 1_024**2 // 2), (1_100, 1, 1_000, 2 * 1_024**2), (1_100, 2, 1_001, 1_024**2)]
    assert sorted(tuple(r) for r in top_k.nearest(mixed, F.col("id") % 100 == 0, k=5).collect()) == wanted + short


def test_digest_of_no_findings(spark, tmp_path):
    spark.createDataFrame([(1, "clean")], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = personal_data.document_personal_data(spark, str(tmp_path)).first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest() and row.spans == ""
