"""Finding and masking personal data in texts with regular expressions, checksums and context.

Each kind of data has a pattern that proposes spans, an optional checksum or range test
that confirms them, and words that raise its score when they stand close by. A span
counts when its score reaches ``THRESHOLD``; kinds whose pattern and test are proof
enough start there, the others need a context word.

Everything is built from column functions: a text's matches and the pieces between
them come from the same pattern, and their lengths give each match's place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import doc_texts
from tidewater.sources import read_table

THRESHOLD = 0.5
CONTEXT_SCORE = 0.4
CONTEXT_CHARS = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """The remainder of an account number whose first four characters go to the end, letters counting 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    values = F.transform(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v < 10, 10).otherwise(100) + v) % 97)


@dataclass(frozen=True)
class Kind:
    """How to find one kind of personal data.

    ``needs`` is a character that every match holds: texts without it are not searched.
    Patterns use possessive repeats and starts that look back, so that a long run of
    digits or letters is read once and not again from each of its characters.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float = THRESHOLD
    context: str = ""
    needs: str = ""


_LOCAL = "A-Za-z0-9._%+-"
#: The longest possible matches of these patterns, from left to right, are found first and tested afterwards.
BASE_KINDS = (
    Kind("email", rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)){3}$"),
         needs="."),
    # Whole chains of 13 to 19 digits; a chain begins where no digit stands before it.
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){12,18}+(?![ -]?[0-9])", lambda m: F.call_function("luhn_check", _digits(m))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.char_length(_digits(m)).between(9, 15), needs="+"),
)
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         lambda m: _mod_97(m) == 1),
    Kind("local_phone", r"(?<![0-9+(])(?<![0-9+][ -])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", lambda m: F.lit(True),
         score=0.2, context=r"(?i)\b(?:phone|telephone|tel|call|mobile|fax)\b"),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda m: F.lit(True),
         score=0.3, context=r"(?i)\b(?:ssn|social security)\b", needs="-"),
)


def _spans(kind: Kind) -> Column:
    """The confirmed spans of ``text`` as an array of ``(start, end)``, in code points, end exclusive."""
    found = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))
    between = F.split("text", kind.pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(seen: Column, x: Column) -> Column:
        start = seen.at + F.char_length(x.gap)
        end = start + F.char_length(x.match)
        score = F.lit(kind.score)
        if kind.context:
            near = F.substr(F.col("text"), F.greatest(start - CONTEXT_CHARS + 1, F.lit(1)), end - start + 2 * CONTEXT_CHARS)
            score = score + F.when(near.rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        counts = F.coalesce(kind.confirm(x.match), F.lit(False)) & (score >= THRESHOLD)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(counts, F.array_append(seen.spans, span)).otherwise(seen.spans).alias("spans"))

    # The last piece follows the last match and has no match of its own.
    steps = F.filter(F.arrays_zip(between.alias("gap"), found.alias("match")), lambda x: x.match.isNotNull())
    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen.spans)
    likely = F.regexp_like("text", F.lit(kind.pattern))
    if kind.needs:
        likely = F.contains("text", F.lit(kind.needs)) & likely
    return F.when(likely, spans).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` of every document with an array of ``(start, end)`` per kind, named after it.

    A null text is empty and has no spans. Kinds that need context give way to spans of
    ``BASE_KINDS`` that they overlap.
    """
    found = doc_texts(docs).select("doc_id", "text", *[_spans(k).alias(k.name) for k in (*BASE_KINDS, *MORE_KINDS)])
    base = F.concat(*[F.col(k.name) for k in BASE_KINDS])
    clear = {
        k.name: F.filter(k.name, lambda s: ~F.exists(base, lambda b: (b.start < s.end) & (s.start < b.end)))
        for k in MORE_KINDS
    }
    return found.withColumns(clear)


def _listed(kinds: tuple[Kind, ...]) -> Column:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s.start, s.end))

    return F.array_join(F.concat(*[listed(k.name) for k in kinds]), ",")


def describe_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of the base spans, and all ``spans`` as text."""
    return find_personal_data(docs).select(
        "doc_id",
        *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(_listed(BASE_KINDS), 256).alias("base_sha256"),
        _listed((*BASE_KINDS, *MORE_KINDS)).alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span of their ``text`` replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans become one mask, named after the first. A null text stays null,
    and all other columns stay as they are.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = find_personal_data(rows).withColumnRenamed("doc_id", "_row")
    text = F.col("text")

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.lit(kind).alias("kind")))

    spans = F.array_sort(F.concat(*[named(k.name) for k in (*BASE_KINDS, *MORE_KINDS)]))

    def mask(seen: Column, s: Column) -> Column:
        before = F.concat(seen.out, F.substr(text, seen.at + 1, s.start - seen.at), F.lit("["), s.kind, F.lit("]"))
        return F.struct(F.when(s.start >= seen.at, before).otherwise(seen.out).alias("out"), F.greatest(s.end, seen.at).alias("at"))

    masked = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), mask,
        lambda seen: F.concat(seen.out, F.substr(text, seen.at + 1)),
    )
    own = F.col("_row")
    return found.select(*[
        (F.when(own["text"].isNotNull(), masked) if c == "text" else own[c]).alias(c) for c in docs.columns
    ])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts, digest and spans."""
    return describe_personal_data(read_table(spark, sf_dir, "documents"))
