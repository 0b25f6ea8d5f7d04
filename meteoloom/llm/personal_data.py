"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is a column expression. The patterns are written so that matching
takes time in proportion to a text's length: a run of characters is entered
only at its start (or where the last match ended) and is never given back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.frames import free_name, table


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``sure`` is the score of a confirmed match without context; a context
    word in the characters before it adds :data:`CONTEXT_BONUS`. Matches that
    stay under :data:`KEEP_SCORE` are dropped.
    """

    name: str
    pattern: str
    context: str
    sure: float
    needs: str = ""  # a text without this string has no match
    whole: str = ""  # the whole match, where ``pattern`` finds only its first characters


IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban() -> str:
    """An account number at the start of a text, as long as its country's are.
    With a country code that is not listed, it takes in all that follows."""
    def after(codes: str, count: str) -> str:
        return rf"{codes}[0-9]{{2}}(?:\x20?[A-Z0-9]){{{count}}}+"
    known = [after(f"(?:{codes.replace(' ', '|')})", str(length - 4)) for length, codes in IBAN_LENGTHS.items()]
    other = after(f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}", "11,30")
    return f"^(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"mail|contact|write|courriel|correo", 0.7, "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|server|host|login|address", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"card|visa|credit|payment|karte|carte|tarjeta", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"phone|call|tel|mobile|fax", 0.6, "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9])",
         r"iban|account|bank|konto|compte|cuenta", 0.9, whole=_iban()),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"ssn|social security", 0.4),
)
BASE_KINDS = ("email", "ip", "card", "phone")
WHOLE_CHARS = 70  # no whole match is longer, with the character after it
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
KEEP_SCORE = 0.6


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(iban: Column) -> Column:
    """Whether an account number (no spaces) leaves 1 when divided by 97."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _confirmed(kind: str, match: Column) -> Column:
    """Whether a proposed match passes its kind's validator."""
    if kind == "ip":
        small = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?+"
        return match.rlike(rf"^{small}(?:\.{small}){{3}}$")
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return mod97_valid(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _located(text: Column, found: Column, pattern: str) -> Column:
    """Each match with its start and end: a match starts where the pieces and
    matches before it end."""
    pieces = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), end.alias("end"), item["match"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))
    items = F.zip_with(F.slice(pieces, F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.aggregate(items, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def _kept(text: Column, matches: Column, kind: Kind) -> Column:
    """The confirmed matches of one kind whose score is high enough."""
    def scored(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substr(text, first + 1, span["start"] - first))
        score = F.lit(kind.sure) + F.when(before.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"),
                        span["end"].alias("end"), F.round(score, 2).alias("score"))

    def extended(span: Column) -> Column:
        match = F.regexp_extract(F.substr(text, span["start"] + 1, F.lit(WHOLE_CHARS)), kind.whole, 0)
        return F.struct(span["start"].alias("start"), (span["start"] + F.length(match)).alias("end"), match.alias("match"))
    spans = _located(text, matches, kind.pattern)
    if kind.whole:
        spans = F.transform(spans, extended)
    spans = F.filter(spans, lambda span: _confirmed(kind.name, span["match"]))
    return F.filter(F.transform(spans, scored), lambda span: span["score"] >= KEEP_SCORE)


def find_personal_data(rows: DataFrame, text: str = "text", into: str = "findings") -> DataFrame:
    """``rows`` with a column ``into``: an array of struct<kind, start, end,
    score> ordered by kind (as in :data:`KINDS`) and start, in code points with
    ``end`` exclusive. A null text has none. A column named ``into`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    made = {kind.name: f"_{into}_{kind.name}" for kind in KINDS}
    nothing = F.array().cast("array<string>")
    out = rows.drop(into)
    for kind in KINDS:
        found = F.regexp_extract_all(value, F.lit(kind.pattern), F.lit(0))
        out = out.withColumn(made[kind.name], F.when(F.contains(value, F.lit(kind.needs)), found).otherwise(nothing)
                             if kind.needs else found)
    lists = [F.when(F.size(made[kind.name]) > 0, _kept(value, F.col(made[kind.name]), kind)).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")) for kind in KINDS]
    return out.withColumn(into, F.concat(*lists)).drop(*made.values())


def redact(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with each finding in ``text`` replaced by its kind in brackets,
    such as ``[EMAIL]``. Where findings overlap, the first names the place."""
    into = free_name(rows, "findings")
    found = find_personal_data(rows, text, into)
    ordered = F.array_sort(F.transform(into, lambda f: F.struct(f["start"], f["end"], f["kind"])))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substr(F.col(text), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]")))
                        .otherwise(state["out"]).alias("out"))
    clean = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substr(F.col(text), s["at"] + 1)))
    return found.withColumn(text, F.when(F.size(into) > 0, clean).otherwise(F.col(text))).select(*rows.columns)


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: doc_id, a count for each base kind,
    the digest of the base kinds' places, and all places as text."""
    found = find_personal_data(table(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("findings")).alias("spans"))
