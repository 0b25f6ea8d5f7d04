"""BPE encoding and decoding of whole texts with a frequent-word lexicon.

The corpus' most frequent words are merged once and compiled, with their ids,
into a minimal acyclic transducer that every executor maps into memory. A text
is then mostly looked up; only words outside the lexicon go through the merges,
which give the same ids, so the lexicon's size decides the speed alone. It
holds words in small letters and without a closing mark, which is looked up by
itself, so that one entry serves a word wherever it stands in a sentence.

It reads tokenizer files of the kind with lower-casing, word ends and byte
symbols. White space is not kept by such vocabularies: a decoded text is the
text's tokens, set apart by spaces.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteoloom.llm.frames import table
from meteoloom.llm.transducer import Lexicon, compile_lexicon
from meteoloom.llm.words import PIECE_BYTES, Words, pieces, split_words

FREQUENT = 131_072
LONGEST = 48  # bytes of a lexicon word
REMEMBERED = 131_072  # merged words that a process keeps, of some 400 bytes each
TOKENIZER = "word_bpe_49k.json"

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32  # A-Z
_PLAIN = np.array([chr(byte).isalnum() and byte < 128 for byte in range(256)])


class Merger:
    """Exact encoding of one word at a time, from a tokenizer file's content.
    The tokenizers library applies the file's rules for normal forms and for
    splitting, which follow its own version of Unicode."""

    def __init__(self, content: str):
        file = json.loads(content)
        model = file["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = (tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")) for pair in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.end = model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.marked = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        # Without its vocabulary, which only takes room here.
        bare = file | {"added_tokens": [], "post_processor": None, "model": model | {"vocab": {}, "merges": []}}
        rules = Tokenizer.from_str(json.dumps(bare))
        self.normalise, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.merge = lru_cache(REMEMBERED)(self._merge)

    def tokens(self) -> list[str]:
        """The vocabulary's strings by id."""
        names = {number: name for name, number in (self.ids | self.special).items()}
        return [names.get(number, "") for number in range(max(names) + 1)]

    def _merge(self, part: str) -> tuple[int, ...]:
        own = list(part)
        own[-1] += self.end
        if len(own) > 200:
            own = self._merge_long(own)
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, none) for pair in zip(own, own[1:])]
        while ranks and (low := min(ranks)) < none:
            k = ranks.index(low)
            own[k:k + 2] = [own[k] + own[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((own[k - 1], own[k]), none)
            if k < len(ranks):
                ranks[k] = rank((own[k], own[k + 1]), none)
        return tuple(self.ids[symbol] for symbol in own if symbol in self.ids)

    def _merge_long(self, own: list[str]) -> list[str]:
        """The same merges in the same order, from a heap: for words so long
        that looking through all pairs each time would take too long."""
        after, before = [*range(1, len(own)), -1], [*range(-1, len(own) - 1)]

        def pair(k: int) -> list[tuple[int, int, str, str]]:
            if k < 0 or after[k] < 0 or (found := self.ranks.get((own[k], own[after[k]]))) is None:
                return []
            return [(found, k, own[k], own[after[k]])]
        waiting = [entry for k in range(len(own)) for entry in pair(k)]
        heapify(waiting)
        while waiting:
            _, k, left, right = heappop(waiting)
            gone = after[k]
            if own[k] != left or gone < 0 or own[gone] != right:
                continue
            own[k], own[gone], after[k] = left + right, "", after[gone]
            if after[k] >= 0:
                before[after[k]] = k
            after[gone] = -1
            for entry in (*pair(before[k]), *pair(k)):
                heappush(waiting, entry)
        return [symbol for symbol in own if symbol]

    def _encode_plain(self, text: str) -> list[int]:
        return [number for part, _ in self.split(self.normalise(text)) for number in self.merge(part)] if text else []

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word. Words are split in one go, set apart by
        spaces; those that hold white space or special tokens come alone."""
        out: list[list[int]] = [[] for _ in words]
        alone = [self.marked.search(word) is not None or len(word.split()) != 1 for word in words]
        plain = [k for k, odd in enumerate(alone) if not odd]
        for k in (k for k, odd in enumerate(alone) if odd):
            out[k] = self.encode(words[k])
        normal = self.normalise(" ".join(words[k] for k in plain)) if plain else ""
        gaps = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32)
        parts = self.split(normal) if normal else []
        for (part, _), k in zip(parts, np.searchsorted(gaps, [start for _, (start, _) in parts]).tolist(), strict=True):
            out[plain[k]] += self.merge(part)
        return out

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the strings of special tokens in it are theirs."""
        out, at = [], 0
        for found in self.marked.finditer(text):
            out += [*self._encode_plain(text[at:found.start()]), self.special[found[0]]]
            at = found.end()
        return [*out, *self._encode_plain(text[at:])]


def closing_marks(special: Iterable[str]) -> np.ndarray:
    """Which bytes end a sentence or clause and are in no special token."""
    return np.array([chr(byte) in ".,;:!?" and not any(chr(byte) in token for token in special) for byte in range(256)])


def cut_words(texts: pa.Array, marks: np.ndarray) -> Words:
    """The words of some texts. A closing mark after an ASCII letter or digit
    is a word of its own, as it is to the tokenizer."""
    words = split_words(texts)
    last = words.end - 1
    cut = np.flatnonzero((last > words.start) & marks[words.data[last]] & _PLAIN[words.data[last - 1]])
    return Words(words.data, np.insert(words.start, cut + 1, last[cut]), np.insert(words.end, cut, last[cut]),
                 words.first + np.searchsorted(cut, words.first))


def count_words(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The different words of each piece in small letters with their counts,
    very long ones left out."""
    for piece in pieces(batches, most=2 * PIECE_BYTES):
        words = cut_words(piece.column("text"), marks)
        short = words.end - words.start <= LONGEST
        _, where, often = np.unique(words.hashes()[short], return_index=True, return_counts=True)
        text = _SMALL[words.data].tobytes()
        found = [text[a:b] for a, b in zip(words.start[short][where], words.end[short][where], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), often], ["word", "n"])


def frequent_words(docs: DataFrame, marks: np.ndarray, most: int = FREQUENT) -> list[bytes]:
    """The most frequent words of all texts, in order."""
    top = (docs.select("text").mapInArrow(lambda batches: count_words(batches, marks), "word binary, n bigint")
           .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).select("word").toArrow())
    return sorted(top.column("word").to_pylist())


class Encoder:
    """The lexicon and merges as one executor process holds them."""

    def __init__(self, content: str, lexicon: str, ids: np.ndarray, bounds: np.ndarray):
        self.merger, self.lexicon, self.ids, self.bounds = Merger(content), Lexicon(lexicon), ids, bounds
        self.marks = closing_marks(self.merger.special)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text."""
        words = cut_words(texts, self.marks)
        number = self.lexicon.find(_SMALL[words.data], words.start, words.end)
        unseen = np.flatnonzero(number < 0)
        text = words.data.tobytes()
        merged = self.merger.encode_words([text[a:b].decode() for a, b in zip(words.start[unseen], words.end[unseen], strict=True)])
        size = self.bounds[number + 1] - self.bounds[number]
        size[unseen] = [len(own) for own in merged]
        begin = np.append(0, np.cumsum(size))
        first = self.bounds[number]
        first[unseen] = len(self.ids) + np.cumsum(size[unseen]) - size[unseen]
        pool = np.concatenate([self.ids, np.fromiter((i for own in merged for i in own), np.int32)])
        ids = pool[np.arange(begin[-1]) + np.repeat(first - begin[:-1], size)]
        return pa.ListArray.from_arrays(pa.array(begin[words.first], pa.int32()), pa.array(ids, pa.int32()))


_encoders: dict[str, Encoder] = {}  # of this process, by lexicon file


def encode(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "ids", most: int = FREQUENT) -> DataFrame:
    """``docs`` with ``into``, the ids of each text's tokens, replacing a
    column of that name. Null and empty texts have none. ``tokenizer`` is the
    path of the tokenizer file on the machine that plans the job."""
    context = docs.sparkSession.sparkContext
    content = Path(tokenizer).read_text(encoding="utf-8")
    merger = Merger(content)
    words = frequent_words(docs.select(F.col(text).alias("text")), closing_marks(merger.special), most)
    words = [word for word in words if not merger.marked.search(word.decode())]  # special tokens have capitals of their own
    merged = merger.encode_words([word.decode() for word in words])
    merger.merge.cache_clear()  # each word comes once
    name = f"lexicon-{uuid.uuid4().hex}"
    path = Path(tempfile.mkdtemp(prefix="lexicon-")) / name
    compile_lexicon(words, path)
    context.addFile(str(path))
    bounds = np.append(0, np.cumsum([len(own) for own in merged], dtype=np.int64)).astype(np.int64)
    sent = context.broadcast((content, np.fromiter((i for own in merged for i in own), np.int32), np.append(bounds, 0)))
    kept = docs.drop(into)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = Encoder(sent.value[0], SparkFiles.get(name), *sent.value[1:])
        for piece in pieces(batches, text):
            yield pa.RecordBatch.from_arrays([*piece.columns, _encoders[name].encode(piece.column(text))], [*piece.schema.names, into])
    return kept.mapInArrow(apply, kept.withColumn(into, F.array().cast("array<int>")).schema)


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text of an array of ids: its tokens, set apart by spaces."""
    tokens = F.split(F.lit("\n".join(Merger(Path(tokenizer).read_text(encoding="utf-8")).tokens())), "\n")
    return F.array_join(F.transform(ids, lambda number: F.get(tokens, number)), " ")


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and decoded text: doc_id,
    n_tokens, ids_sha256, decoded_sha256. The tokenizer file is by default the
    one in the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    found = encode(table(spark, root, "documents").select("doc_id", "text"), tokenizer)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(decoded(F.col("ids"), tokenizer).cast("binary"), 256).alias("decoded_sha256"))
