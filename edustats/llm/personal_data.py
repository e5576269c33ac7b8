"""Personal data in texts: fixed patterns, extended by bootstrapped contexts.

E-mail addresses, IP addresses, payment cards and telephone numbers that fixed
patterns find are the seeds. The words around a seed make lexical contexts
("call me at _"). Contexts and the identifier-like words they surround form a
graph over all documents: a context is trusted as far as the identifiers in it
are, an identifier as far as its contexts are. After a few rounds, identifiers
that only trusted contexts point to are reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from edustats.llm.tables import read_table, store

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBERS = re.compile(r"[0-9][0-9 .-]*")  # every address and card lies inside one of these
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"[0-9@]\S*")  # the rest of a word from its first digit or at sign
_EDGE = "\"'`<>()[]{},;:.!?*"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d // 10 + d % 10 for d in twice)) % 10 == 0


def fixed_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """``(start, number of the kind, end)`` of what the fixed patterns find,
    leftmost first and without overlap within a kind."""
    last = 0
    if "@" in text:
        for found in _DOMAIN.finditer(text):
            at = found.start()
            low = max(last, text.rfind("@", last, at) + 1)
            start = low + len(text[low:at].rstrip(_LOCAL))
            if start < at:
                last = found.end()
                yield start, 0, last
    for numbers in _NUMBERS.finditer(text):
        begin, end = numbers.span()
        if end - begin < 7:
            continue
        for found in _IP.finditer(text, begin, end):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
                yield found.start(), 1, found.end()
        for found in _CARD.finditer(text, begin, end):
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield found.start(), 2, found.end()
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in found[0]) <= 15:
            yield found.start(), 3, found.end()


def contexts(text: str, start: int, end: int) -> list[str]:
    """The one and two words before a place, and the words on both sides, with
    digits made alike; only contexts that hold a letter."""
    before = text[max(0, start - 60):start].split()[-2:]
    after = text[end:end + 30].split()[:1]
    found = {"< " + " ".join(before), "< " + " ".join(before[-1:]), "<> " + " ".join(before[-1:] + ["_"] + after)}
    return [re.sub(r"[0-9]+", "0", c.lower()) for c in sorted(found) if re.search(r"[^\W\d_]", c)]


def mentions(text: str) -> Iterator[tuple[int, int, int, str, list[str]]]:
    """Identifier-like places: start, kind (-1: none yet), end, the characters
    there and the contexts."""
    spans = sorted(fixed_spans(text))
    for start, kind, end in spans:
        yield start, kind, end, text[start:end].lower(), contexts(text, start, end)
    k, last = 0, 0
    for found in _CANDIDATE.finditer(text):
        before, last = text[last:found.start()], found.end()
        head = "" if not before or before[-1].isspace() else before.rsplit(None, 1)[-1]
        word = head + found[0]
        inner = word.strip(_EDGE)
        start = found.start() - len(head) + word.find(inner)
        end = start + len(inner)
        while k < len(spans) and spans[k][2] <= start:
            k += 1
        taken = any(low < end and high > start for low, _, high in spans[k:k + 8])
        if 6 <= len(inner) <= 64 and not taken:
            yield start, -1, end, inner.lower(), contexts(text, start, end)


def _trusted(places: DataFrame, rounds: int, least: float, seeds: int) -> DataFrame:
    """``context, kind, trust`` of contexts that surround identifiers of one kind.

    Trust is the mean of what is known of the different identifiers in a
    context, drawn towards zero for rare contexts. An identifier is as likely
    as it is that one of its contexts is right; seeds are certain.
    """
    edges = store(places.select("value", "kind", F.explode("contexts").alias("context")).distinct(), "contexts")
    known = edges.select("value", *((F.col("kind") == k).cast("double").alias(f"k{k}") for k in range(len(KINDS)))) \
        .groupBy("value").agg(*(F.max(f"k{k}").alias(f"k{k}") for k in range(len(KINDS))))
    trust = None
    for _ in range(rounds):
        sums = edges.select("value", "context").distinct().join(known, "value").groupBy("context") \
            .agg(F.count("*").alias("n"), *(F.sum(f"k{k}").alias(f"k{k}") for k in range(len(KINDS))))
        trust = store(sums.select("context", *(F.when(F.col(f"k{k}") >= seeds, F.col(f"k{k}") / (F.col("n") + 1))
                                               .otherwise(0.0).alias(f"t{k}") for k in range(len(KINDS))))
                      .where(" or ".join(f"t{k} > 0" for k in range(len(KINDS)))), "trust")
        known = store(edges.join(trust, "context").groupBy("value").agg(*(
            F.greatest(F.max((F.col("kind") == k).cast("double")), 1 - F.exp(F.sum(F.log(1 - F.col(f"t{k}"))))).alias(f"k{k}")
            for k in range(len(KINDS)))), "known")
    kinds = F.array(*(F.struct(F.col(f"t{k}").alias("trust"), F.lit(k).alias("kind")) for k in range(len(KINDS))))
    return trust.select("context", F.array_max(kinds).alias("best")).select("context", "best.*").where(F.col("trust") >= least)


def personal_data(docs: DataFrame, rounds: int = 3, least: float = 0.7, seeds: int = 5,
                  text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key, fixed, added``, two arrays of spans
    ``start, kind, end`` in code points (end exclusive; kinds as numbered in KINDS).

    ``fixed`` has what the fixed patterns find; ``added`` has other words with
    a digit or an at sign, of 6 to 64 characters, in a context of which
    ``least`` of the different identifiers are of one kind, ``seeds`` of them
    or more. Null and empty texts have no spans.
    """
    @arrow_udf("array<struct<start: int, kind: int, end: int, value: bigint, contexts: array<string>>>")
    def find(texts: pa.Array) -> pa.Array:
        out = [[{"start": s, "kind": k, "end": e, "value": int.from_bytes(sha256(v.encode()).digest()[:7]), "contexts": c}
                for s, k, e, v, c in mentions(t or "")] for t in texts.to_pylist()]
        return pa.array(out, pa.list_(pa.struct([
            ("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64()),
            ("contexts", pa.list_(pa.string()))])))

    source = F.col(f"`{text}`")
    rows = store(docs.select(F.col(f"`{key}`").alias(key), F.xxhash64(source).alias("text_id"), find(source).alias("places")), "places")
    places = rows.select("text_id", F.inline("places"))
    trusted = _trusted(places, rounds, least, seeds)
    added = places.where("kind < 0").select("text_id", "start", "end", F.explode("contexts").alias("context")).distinct() \
        .join(trusted, "context").groupBy("text_id", "start", "end").agg(F.max(F.struct("trust", "kind")).alias("best")) \
        .groupBy("text_id").agg(F.collect_list(F.struct("start", F.col("best.kind").alias("kind"), "end")).alias("added"))
    fixed = F.expr("transform(filter(places, p -> p.kind >= 0), p -> struct(p.start as start, p.kind as kind, p.end as end))")
    return rows.select(key, "text_id", fixed.alias("fixed")).join(added, "text_id", "left") \
        .select(key, "fixed", F.coalesce("added", F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)")).alias("added"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, in order of start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = personal_data(read_table(spark, folder, "documents"))
    counts = (F.expr(f"cast(size(filter(fixed, s -> s.kind = {k})) as bigint)").alias(f"n_{name}") for k, name in enumerate(KINDS))
    return found.select("doc_id", *counts,
                        F.sha2(spans_text(F.col("fixed")), 256).alias("base_sha256"),
                        spans_text(F.concat("fixed", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"))
