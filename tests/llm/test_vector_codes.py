"""Vector codes against plain rounds that compare every part with every entry."""

import numpy as np
import pytest

from meteoloom.llm import vector_codes


def plain_rounds(vectors, first, parts, rounds):
    """Codes, errors and codebooks without any bound."""
    values = vectors.reshape(len(vectors), parts, -1)
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squares = ((values[:, :, None] - books[None]) ** 2).sum(axis=-1)
        code = squares.argmin(axis=-1)
        if step == rounds:
            return code, squares.min(axis=-1).sum(axis=1), books
        for part in range(parts):
            for entry in set(code[:, part].tolist()):
                own = values[code[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)


def test_equal_to_plain_rounds(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(0, 0.3, (400, 8)) + draw.integers(0, 3, (400, 1))).round(1)  # rounded, so that distances tie
    vectors[50:90] = vectors[7]  # many equal rows
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    none = [(900, None, "x"), (901, [None] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, [float("inf")] * 8, None), (904, [], "x")]
    table = spark.createDataFrame(none + rows[::-1], "vec_id bigint, embedding array<double>, code string").withColumn("row", vector_codes.F.lit(1))
    coded, books = vector_codes.compress(table, parts=4, entries=5, rounds=4)
    whole = np.floor(vectors * 4_096).astype(np.int64)
    code, error, wanted = plain_rounds(whole, whole[:5], 4, 4)
    assert (books == wanted).all() and coded.columns == ["vec_id", "embedding", "row", "code", "error"]
    got = {row.vec_id: row for row in coded.collect()}
    assert set(got) == set(range(400))
    for i, row in got.items():
        assert list(row.code) == code[i].tolist() and row.error == error[i]
        assert ((vector_codes.restored(row.code, books) * 4_096 - whole[i]) ** 2).sum() == pytest.approx(row.error)


def test_bounds_spare_most_comparisons():
    draw = np.random.default_rng(6)
    centres = draw.integers(-4_000, 4_000, (8, 4))
    values = (centres[draw.integers(0, 8, 2_000)] + draw.integers(-99, 99, (2_000, 4)))[:, None].astype(np.int32)
    books = [centres[None] + 30, centres[None] + 10, centres[None]]
    state = np.zeros((2_000, 1), np.uint8), np.full((2_000, 1), -1.0), np.zeros((2_000, 1), np.uint8)
    compared = [vector_codes.assign(values, *state, books[:count]) for count in (1, 2, 3)]
    assert compared[0] == 2_000 and compared[1] + compared[2] < 200
    assert (state[0][:, 0] == vector_codes.squared_distances(values[:, 0], centres).argmin(axis=1)).all()


def test_few_short_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0]), (2, [1.0]), (None, [5.0, 5.0, 5.0])], "vec_id int, embedding array<float>")
    coded, books = vector_codes.compress(table, parts=2, rounds=1)
    assert books.shape == (2, 2, 2) and coded.count() == 4
    assert coded.where("vec_id = 2").select("code", "error").distinct().count() == 1
    coded, books = vector_codes.compress(table.limit(0))
    assert coded.count() == 0 and books.size == 0
