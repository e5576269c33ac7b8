"""Removing passages that stand earlier in the corpus: sorted suffixes, a bucket at a time.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier.
To find these, the beginnings of all suffixes are compared. A suffix belongs to
the bucket of the smallest hash among the short grams in its first ``length``
bytes, so that equal beginnings share a bucket, and neighbouring suffixes mostly
do too: they travel as one piece of text, packed by ranges of buckets. Each task
then sorts one block of whole buckets at a time.

Suffixes are sorted by their first and last few bytes only. What remains equal
is a long tie, and is settled by a difference cover: of every ``PERIOD`` places
in the block, the few in ``COVER`` have the strings that start there ranked
beforehand. Any two suffixes reach such places within the same few steps, and
equal ranks there prove that the middles are equal too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.llm.tables import read_table

LENGTH = 100  # bytes of a repeated passage, at least
LEVEL = 3  # of compression
GRAM = 12  # bytes whose hash picks a bucket, 8 to 24
PERIOD, COVER = 7, (0, 1, 3)  # every distance modulo 7 is one between two places of the cover
STEP = 1 << 20  # suffixes cut or sorted at a time
STEPS_PACKED = 4  # as many steps are packed and compressed together
PART_BYTES = 8 << 20  # of all texts, for each range of buckets that a task holds at once
#: STEPS[r, s]: steps after which places with remainders r and s are both in the cover.
STEPS = np.array([[next(d for d in range(PERIOD) if (r + d) % PERIOD in COVER and (s + d) % PERIOD in COVER)
                   for s in range(PERIOD)] for r in range(PERIOD)])


def _words(text: np.ndarray, count: int) -> np.ndarray:
    """The eight bytes from each of the first ``count`` places on, as one number."""
    return np.ndarray(count, "<u8", text, strides=(1,))


def bucket_keys(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each string of ``length`` bytes in ``text``, and whether the gram
    that picked it stands elsewhere in the string, or in the one before it."""
    count = len(text) - GRAM + 1
    hashes = _words(text, count) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= _words(text[GRAM // 2 - 4:], count) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    hashes += _words(text[GRAM - 8:], count)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    grams = length - GRAM + 1
    low = np.uint64((1 << grams.bit_length()) - 1)
    place = np.arange(count, dtype=np.uint64) & low  # unique in a string; settles ties of hashes
    found = []
    for tie in (place, place ^ low):
        smallest, width = hashes & ~low | tie, 1
        while 2 * width <= grams:  # the smallest of 2, 4, 8 ... neighbours
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        found.append(np.minimum(smallest[:len(smallest) - grams + width], smallest[grams - width:]))
    again = found[0] ^ found[1] != low
    again[1:] |= found[0][1:] != found[0][:-1]
    return (found[0] & ~low) * np.uint64(0x9E3779B97F4A7C15), again  # smallest hashes are small; spread them again


def _first_equal(text: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each place of ``start`` equal those at an
    earlier entry of ``start``."""
    size = length - 8  # the strings ranked; with 8 bytes at each end they cover all
    ends = _words(text, len(text) - 7)
    repeated = np.zeros(len(start), bool)
    order = np.lexsort((ends[start + size], ends[start]))
    same = (ends[start[order[1:]]] == ends[start[order[:-1]]]) & (ends[start[order[1:]] + size] == ends[start[order[:-1]] + size])
    tied = np.append(False, same)
    tied[:-1] |= same
    group = np.cumsum(np.append(True, ~same))[tied]
    order = order[tied]
    if not len(order):
        return repeated

    needed = (start[order][:, None] + np.arange(PERIOD)).ravel()
    needed = np.unique(needed[np.isin(needed % PERIOD, COVER) & (needed + size <= len(text))])
    strings = np.ndarray(len(text) - size + 1, f"S{size}", text, strides=(1,))
    rank = np.zeros(len(text), np.int32)
    rank[needed] = np.unique(strings[needed], return_inverse=True)[1]
    while len(order):
        first = np.append(True, group[1:] != group[:-1])
        head = start[order[np.flatnonzero(first)[np.cumsum(first) - 1]]]
        own = start[order]
        steps = STEPS[own % PERIOD, head % PERIOD]
        equal = rank[own + steps] == rank[head + steps]
        repeated[order[equal & ~first]] = True
        order, group = order[~equal], group[~equal]
    return repeated


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts behind one another, and where each begins; the last entry is the end."""
    texts = texts.cast(pa.large_binary())
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[places[0]:places[-1]]
    return data, places - places[0]


def _distinct(pieces: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The first of equal pieces, in the order given, and the later ones."""
    code = pieces.column("piece").dictionary_encode().indices.to_numpy()
    doc, row, first = (pieces.column(c).to_numpy() for c in ("doc", "row", "first"))
    order = np.lexsort((first, row, doc, code))
    again = np.append(False, code[order[1:]] == code[order[:-1]])
    same = np.append(False, (doc[order[1:]] == doc[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
                     & (first[order[1:]] == first[order[:-1]]))  # a repeated row of the table
    return pieces.take(np.sort(order[~again])), pieces.take(np.sort(order[again & ~same]))


def _pieces(text: np.ndarray, begins: np.ndarray, docs: np.ndarray, rows: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """Texts cut where the bucket changes: each piece holds neighbouring suffixes,
    with as many bytes after the last as are compared."""
    for at in range(0, len(text) - length + 1, STEP):
        part = text[at:at + STEP + length - 1]
        keys, again = bucket_keys(part, length)
        place = np.arange(at, at + len(keys))
        of = np.searchsorted(begins, place, "right") - 1
        whole = place + length <= begins[of + 1]
        changes = np.append(True, (keys[1:] != keys[:-1]) | (whole[1:] != whole[:-1]) | (of[1:] != of[:-1]))
        start = np.flatnonzero(changes)
        count = np.diff(np.append(start, len(keys)))
        again[start] = False  # an equal string further on in the piece shows it too
        folded = np.logical_or.reduceat(again, start)[whole[start]]
        start, count = start[whole[start]], count[whole[start]]
        view = part.tobytes()
        yield pa.RecordBatch.from_pydict({
            "bucket": keys[start], "doc": docs[of[start]], "row": rows[of[start]],
            "first": start + at - begins[of[start]], "n": count, "folded": folded,
            "piece": pa.array([view[s:s + n + length - 1] for s, n in zip(start.tolist(), count.tolist())], pa.binary())})


def _cut(length: int, parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed pieces for each of ``parts`` ranges of buckets. Of equal pieces
    cut together only the first keeps its text."""
    for batch in batches:
        text, begins = _bytes(batch.column("text"))
        cut = _pieces(text, begins, *(batch.column(c).to_numpy() for c in ("doc", "row")), length)
        while some := list(islice(cut, STEPS_PACKED)):
            yield _packed(pa.concat_batches(some), parts)


def _packed(pieces: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    fresh, repeated = _distinct(pieces)
    pieces = pa.concat_batches([fresh, repeated.set_column(6, "piece", pa.nulls(len(repeated), pa.binary()))])
    part = (pieces.column("bucket").to_numpy() >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    # Half of the hash tells buckets of one range apart; where it does not, they are sorted together.
    pieces = pieces.set_column(0, "bucket", pa.array(pieces.column("bucket").to_numpy().astype(np.uint32)))
    order = np.argsort(part, kind="stable")
    part = part[order]
    start = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
    packed = []
    for rows in np.split(order, start[1:]) if len(part) else ():
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pieces.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", LEVEL))) as stream:
            stream.write_batch(pieces.take(rows))
        packed.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_pydict({"part": part[start].view(np.int64), "pieces": pa.array(packed, pa.binary())})


def _runs(pieces: pa.RecordBatch, first: np.ndarray, last: np.ndarray, of: np.ndarray) -> pa.RecordBatch:
    """Suffixes ``first`` to ``last``, counted within each piece ``of`` the batch."""
    begin = pieces.column("first").to_numpy()[of]
    return pa.RecordBatch.from_pydict({"doc": pieces.column("doc").to_numpy()[of], "row": pieces.column("row").to_numpy()[of],
                                       "first": begin + first, "last": begin + last})


def _whole(pieces: pa.RecordBatch) -> pa.RecordBatch:
    count = pieces.column("n").to_numpy()
    return _runs(pieces, np.zeros_like(count), count - 1, np.arange(len(count)))


def _repeated(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The suffixes in whole buckets of distinct pieces that have an earlier equal."""
    text, begins = _bytes(pieces.column("piece"))
    count = pieces.column("n").to_numpy()
    of = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    repeated = _first_equal(text, begins[of] + number, length)
    start = np.flatnonzero(np.append(True, (repeated[1:] != repeated[:-1]) | (of[1:] != of[:-1])))
    end = np.append(start[1:], len(of)) - 1
    keep = repeated[start]
    return _runs(pieces, number[start[keep]], number[end[keep]], of[start[keep]])


def _sorted_part(pieces: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes with an earlier equal, among all pieces of a range of buckets.

    A piece that is alone in its bucket has none, unless it is ``folded``: it holds
    the gram of its bucket twice, and so perhaps a passage twice."""
    known = pieces.column("piece").is_null()
    yield _whole(pieces.filter(known))
    pieces = pieces.filter(pc.invert(known))
    bucket, doc, row, first = (pieces.column(c).to_numpy() for c in ("bucket", "doc", "row", "first"))
    pieces, repeated = _distinct(pieces.take(np.lexsort((first, row, doc, bucket))))
    yield _whole(repeated)
    bucket = pieces.column("bucket").to_numpy()
    shared = np.append(bucket[1:] == bucket[:-1], False)
    shared[1:] |= shared[:-1]
    pieces = pieces.filter(pa.array(shared | pieces.column("folded").to_numpy(zero_copy_only=False)))
    bucket, count = (pieces.column(c).to_numpy() for c in ("bucket", "n"))
    new = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
    block = (np.cumsum(count) - count)[new] // STEP  # whole buckets, sorted together
    edges = [*new[np.flatnonzero(np.append(True, block[1:] != block[:-1]))], len(bucket)] if len(bucket) else []
    for low, high in zip(edges, edges[1:]):
        yield _repeated(pieces.slice(low, high - low), length)


def _sort(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of buckets after the other; rows come sorted by ``part``."""
    rows = ((part.as_py(), packed) for batch in batches for part, packed in zip(*batch.columns))
    for _, of_part in groupby(rows, itemgetter(0)):
        yield from _sorted_part(pa.concat_batches([pa.ipc.open_stream(packed.as_buffer()).read_next_batch() for _, packed in of_part]), length)


def _place(docs: DataFrame, text: str, key: str) -> DataFrame:
    return docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"),
                       F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-2**63)).alias("doc"), F.hash(f"`{text}`").alias("row"))


def repeated_suffixes(docs: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Where strings of ``length`` bytes start that also start earlier: runs from
    ``first`` to ``last`` byte of the text ``row`` of document ``doc``."""
    texts = _place(docs, text, key).where(F.octet_length("text") >= length).select("doc", "row", "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    pieces = texts.mapInArrow(lambda batches: _cut(length, parts, batches), "part long, pieces binary")
    return pieces.repartition("part").sortWithinPartitions("part") \
        .mapInArrow(lambda batches: _sort(length, batches), "doc long, row int, first long, last long")


def _kept(length: int):
    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut_out(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, found in zip(texts, runs):
            text, found, parts, n = text.as_py() or b"", found.as_py() or (), [], 0
            end = -1  # of the span before
            for run in found:
                if run["first"] > end:
                    parts.append(text[max(end, 0):run["first"]])
                    n += 1
                end = max(end, run["last"] + length)
            parts.append(text[max(end, 0):])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            spans.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                          ["kept", "n_removed", "n_spans"])
    return cut_out


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every text without the bytes that an earlier passage covers.

    Returns a row for each row of ``docs``: its key, ``kept`` (the bytes that
    stay; a character may be cut), ``n_bytes`` before, ``n_removed`` and ``n_spans``,
    the unbroken stretches removed. Earlier means a smaller key, which is an
    integer and null first, or an earlier start in the same text; texts with equal
    keys go by their hash. Rows equal in key and text count as one. A null text
    is an empty one, and passages never run from one text into the next.
    """
    runs = repeated_suffixes(docs, length, text, key).groupBy("doc", "row") \
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    result = _place(docs, text, key).join(runs, ["doc", "row"], "left") \
        .select("key", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), _kept(length)("text", "runs").alias("cut"))
    return result.select(F.col("key").alias(key), "n_bytes", "cut.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of 100 bytes and more stand only once."""
    return without_repeated_passages(read_table(spark, folder, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
