"""Near duplicates by ProbMinHash signatures of word shingles, banding and exact verification.

Each shingle of a text is a Poisson process whose rate is its weight.  Every
arrival falls into one of the signature's registers, which keeps the shingle that
came first; shingles stop once no register can still be won.  Two texts agree in
a register with the probability Jaccard similarity of their shingles.  Every shingle
weighs the same here, however often a text repeats it, which makes that the Jaccard
similarity of the shingle sets, the one that decides whether texts are linked.

Texts that agree in a band of registers share a bucket.  Of pairs with similarity 0.8
one in 4,800 shares none, with 0.85 one in a million; such a link isn't seen.  A bucket compares all
its texts with one hub, the text that shares most buckets with others, by the exact
Jaccard similarity of their shingle sets.  Pairs are left out only where the sets'
parities prove that too many shingles differ.  Those that don't end up in the
hub's class get new hubs in the next round, four times as many as before, until
no bucket has two of them left.  A bucket of copies of any size is thus done
after one comparison for each text.  Where a bucket still holds several classes, its
texts are at last compared with all those of other classes, as a text can be unlike
the hub and yet like another text of the hub's class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.flat import LOWER, SPACE, mix, prefix_sums, span_hashes, spans, sum_by_text, text_of, text_runs, window_hashes
from keyflow.llm.tables import stored

WORDS = 5
SIMILARITY = 0.8
REGISTERS, BANDS, ROWS = 256, 36, 7
#: Arrivals that fill all registers of nearly every text.
ARRIVALS = int(1.3 * REGISTERS * np.log(REGISTERS))
#: Bits that hold whether a text has an odd number of the shingles that fall on them: each shingle that only one of
#: two texts has changes one bit, so the texts differ in at least as many shingles as bits.
PARITIES = 512
#: Bytes of text that are signed at once.
RUN = 1 << 19
#: The id that a document has of its own.
NAMED = "named"
#: Two hashes of a whole row; rows with equal ones are equal, so it doesn't matter which of them stays.
ROW_KEYS = ("_keyflow_key_0", "_keyflow_key_1")
_STEP = np.uint64(0xD1342543DE82EF95)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different shingles in order of hash, how often it has them, and the index of its first one.

    A shingle is ``WORDS`` neighbouring words in lower case; a shorter text is a
    single shingle, and a text without words has none.
    """
    starts, ends, first = spans(~SPACE[data], offsets)
    words = span_hashes(prefix_sums(LOWER[data]), starts, ends)
    hashes, at = window_hashes(words, first, WORDS)
    texts = text_of(first)[at]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < WORDS))
    if len(short):
        place = (np.arange(len(words)) - first[:-1][text_of(first)] + 1).astype(np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + mix(place)), dtype=np.uint64)])
        hashes = np.concatenate([hashes, mix(sums[first[short + 1]] - sums[first[short]])])
        texts = np.concatenate([texts, short])
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    return hashes[at], np.diff(np.append(at, len(hashes))), np.searchsorted(texts[at], np.arange(len(offsets)))


def signatures(hashes: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The shingle that holds each register, one row per text; a text without shingles has zeros."""
    n_texts, sizes = len(first) - 1, np.diff(first)
    when = np.full(n_texts * REGISTERS, np.inf)
    what = np.zeros(n_texts * REGISTERS, np.uint64)
    element, texts = np.arange(len(hashes)), text_of(first)
    time, step = np.zeros(len(hashes)), np.zeros(len(hashes), np.int64)
    burst = -(-ARRIVALS // np.maximum(sizes, 1))[texts]  # a text of few shingles needs many arrivals of each
    while len(element):
        owner = np.repeat(np.arange(len(element)), burst)
        begins = np.cumsum(burst) - burst
        number = np.arange(len(owner)) - begins[owner] + step[owner]
        random = mix(hashes[element][owner] + (number.astype(np.uint64) + np.uint64(1)) * _STEP)
        waits = -np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / weights[element][owner]
        passed = np.cumsum(waits)
        arrival = passed - (passed[begins] - waits[begins])[owner] + time[owner]
        register = texts[element][owner] * REGISTERS + (random & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(when, register, arrival)
        won = when[register] == arrival
        what[register[won]] = hashes[element][owner][won]
        last = begins + burst - 1
        time, step = arrival[last], step + burst
        going = time < when.reshape(n_texts, REGISTERS).max(1)[texts[element]]
        element, time, step = element[going], time[going], step[going]
        burst = np.ones(len(element), np.int64)
    return what.reshape(n_texts, REGISTERS)


def text_bands(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, a hash of the shingle set, the bucket of each band, the number of shingles, their parities and 32-bit hashes.

    Columns named in ``carried`` follow as they are.
    """
    kept = docs.select(*carried).schema.fields

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1), RUN):
                hashes, _, first = shingles(data, offsets)
                whole = mix(sum_by_text(mix(hashes).view(np.int64), first).view(np.uint64) + np.diff(first).astype(np.uint64))
                signed = signatures(hashes, np.ones(len(hashes)), first)
                bands = np.zeros((high - low, BANDS), np.uint64)
                for band in range(BANDS):
                    key = np.full(high - low, band, np.uint64)
                    for row in range(ROWS):
                        key = mix(key + signed[:, band * ROWS + row])
                    bands[:, band] = key
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(high - low + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64))
                )
                fallen = text_of(first) * PARITIES + (hashes & np.uint64(PARITIES - 1)).astype(np.int64)
                odd = np.bincount(fallen, minlength=(high - low) * PARITIES).reshape(-1, PARITIES) % 2 == 1
                bits = np.packbits(odd, axis=1).view(np.int64)
                bits = pa.ListArray.from_arrays(pa.array(np.arange(high - low + 1) * bits.shape[1], pa.int32()), pa.array(bits.ravel()))
                short = pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))
                yield pa.record_batch(
                    [batch.column(0)[low:high], pa.array(whole.view(np.int64)), lists, pa.array(np.diff(first)), bits]
                    + [pa.ListArray.from_arrays(pa.array(first, pa.int32()), short), *(c[low:high] for c in batch.columns[2:])],
                    ["doc_id", "shingle_set", "buckets", "n_shingles", "bits", "shingles", *(f.name for f in kept)],
                )

    schema = "doc_id long, shingle_set long, buckets array<long>, n_shingles long, bits array<long>, shingles array<int>"
    schema += "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(F.col("doc_id").cast("long"), "text", *carried).mapInArrow(sign, schema)


def connected(edges: DataFrame) -> DataFrame:
    """node and class, the smallest node that it is linked to by the edges (a, b), directly or not.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest, until nothing changes.  No edges give no rows.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            return edges.toDF("node", "class")
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.distinct(), "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        small = large.join(least, "a").select("b", "least").where("b <> least").toDF("a", "b")
        edges = stored(small.unionByName(least.toDF("a", "b")).distinct(), "links")


def _unsettled(members: DataFrame, hubs: DataFrame, links: DataFrame | None) -> DataFrame:
    """The members of buckets that are in no hub's class, where a bucket has two or more of them."""
    hubs = hubs.select("bucket", F.col("hub").alias("node"))
    if links is not None:
        members = members.drop("class").join(links, "node", "left").withColumn("class", F.coalesce("class", "node"))
        hubs = hubs.join(links, "node", "left").select("bucket", F.coalesce("class", "node").alias("class"))
    else:
        hubs = hubs.withColumnRenamed("node", "class")
    rest = stored(members.join(hubs, ["bucket", "class"], "left_anti"), "bucket-members")
    several = rest.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return stored(rest.join(several, "bucket", "left_semi"), "bucket-members")


def _marks(wanted: DataFrame) -> DataFrame:
    """One bit for each row's number, set where doc_id has it: little enough to send to all tasks."""
    number, place = F.bitmap_bucket_number("doc_id"), F.bitmap_bit_position("doc_id")
    return wanted.groupBy(number.alias("_range")).agg(F.bitmap_construct_agg(place).alias("_marks"))


def _marked(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows whose doc_id, a row's number, is marked; they stay where they are."""
    number = F.bitmap_bucket_number("doc_id")
    byte = F.expr("cast(conv(hex(substring(_marks, cast(bitmap_bit_position(doc_id) div 8 as int) + 1, 1)), 16, 10) as int)")
    bit = F.expr("cast(shiftleft(1, cast(bitmap_bit_position(doc_id) % 8 as int)) as int)")
    return rows.join(F.broadcast(marks), number == F.col("_range")).where(byte.bitwiseAND(bit) != 0).select(*rows.columns)


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """node, bucket and the bucket's size, for buckets of two or more texts.

    Nearly all buckets hold a single text, so each text's buckets move once, to be counted and picked in one go.
    """
    in_bucket = sets.select(F.col("doc_id").alias("node"), F.explode("buckets").alias("bucket"))
    return in_bucket.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1")


def _may_link(bits: str, n_shingles: str, other_bits: str, other_n: str, similarity: float) -> Column:
    """Whether two texts can still be alike enough, judged by their parities and numbers of shingles."""
    differ = sum(F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(other_bits)[i])) for i in range(PARITIES // 64))
    return differ <= (1 - similarity) / (1 + similarity) * (F.col(n_shingles) + F.col(other_n)) + 1e-6


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets are at least that similar.

    Later rounds have few pairs left, so only the shingles of texts in a pair move to the comparison.
    The hint keeps them from being sent to every task, as their size is underestimated.
    """
    pairs = stored(pairs, "pairs")
    texts = _marked(texts, _marks(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))).hint("merge")
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return (
        pairs.join(texts.toDF("b", "b_shingles"), "b")
        .join(texts.toDF("a", "a_shingles"), "a")
        .where(common >= similarity * (F.size("a_shingles") + F.size("b_shingles") - common))
        .select("a", "b")
    )


def _across_classes(members: DataFrame, links: DataFrame | None, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts that share a bucket but no class, and may be alike.

    The texts outside a bucket's largest class meet all others; those within it needn't meet each other.
    """
    placed = members.select("bucket", "node")
    if links is not None:
        placed = placed.join(links, "node", "left")
        placed = placed.select("bucket", "node", F.coalesce("class", "node").alias("class"))
    else:
        placed = placed.withColumn("class", F.col("node"))
    sizes = placed.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.count("*").alias("classes"), F.max_by("class", F.struct("n", "class")).alias("main"))
    mixed = mixed.where("classes > 1").select("bucket", "main")
    placed = stored(placed.join(mixed, "bucket").join(members.select("bucket", "node", "n_shingles", "bits"), ["bucket", "node"]), "mixed-buckets")
    a = placed.where("class <> main").select("bucket", *(F.col(c).alias(f"a_{c}") for c in ("node", "class", "n_shingles", "bits")))
    b = placed.select("bucket", "main", *(F.col(c).alias(f"b_{c}") for c in ("node", "class", "n_shingles", "bits")))
    once = F.expr("a_class <> b_class and (b_class = main or a_node < b_node)")
    near = _may_link("a_bits", "a_n_shingles", "b_bits", "b_n_shingles", similarity)
    return a.join(b, "bucket").where(once & near).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: class_id, the smallest doc_id of its class, class_size and kept.

    Texts with equal shingle sets are one class from the start, so texts without
    words are, null or empty.  Classes then join over links of at least
    ``similarity``.  The document that names the class stays, and only one of its
    rows if that id is repeated.  A row without an id stays only if no row of its
    class has one; ``class_id`` is then null.
    """
    return _classed(docs.select("doc_id", "text"), similarity)


def _classed(docs: DataFrame, similarity: float = SIMILARITY, carried: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``near_duplicates`` and those named in ``carried``."""
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.col("doc_id").cast("long").alias(NAMED), *carried)
    signed = stored(text_bands(rows, (NAMED, *carried)), "text-bands")  # from here on doc_id is a row's number
    firsts = signed.groupBy("shingle_set").agg(F.min("doc_id").alias("doc_id"))
    sets = _marked(signed, stored(_marks(firsts), "first-texts"))
    members = stored(_shared_buckets(sets), "bucket-members")
    candidates = _marked(signed, stored(_marks(members.select(F.col("node").alias("doc_id"))), "candidates"))
    texts = stored(candidates.select("doc_id", "shingles"), "shingles")
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    reach = reach.join(candidates.select(F.col("doc_id").alias("node"), "n_shingles", "bits"), "node")
    members = stored(members.drop("size").join(reach, "node"), "bucket-members")

    together = members
    members = members.withColumn("class", F.col("node"))
    links, seats = None, 1
    while not members.isEmpty():
        seat = F.pmod(F.xxhash64("node", "bucket"), F.lit(seats))
        hub = F.struct("node", "class", "n_shingles", "bits")
        hubs = members.groupBy("bucket", seat).agg(F.max_by(hub, F.struct("reach", -F.col("node"))).alias("h"))
        hubs = stored(hubs.select("bucket", F.col("h.node").alias("hub"), "h"), "hubs")
        alike = (F.col("class") != F.col("h.class")) & _may_link("bits", "n_shingles", "h.bits", "h.n_shingles", similarity)
        pairs = members.join(hubs, "bucket").where(alike).select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
        found = _alike(pairs, texts, similarity)
        found = stored(found, "links")
        if not found.isEmpty():
            links = connected(found if links is None else found.unionByName(links.toDF("a", "b")))
        members = _unsettled(members, hubs, links)
        seats *= 4
    found = stored(_alike(_across_classes(together, links, similarity), texts, similarity), "links")
    if not found.isEmpty():
        links = connected(found if links is None else found.unionByName(links.toDF("a", "b")))

    named = sets.select("shingle_set", F.col("doc_id").alias("node"))
    if links is not None:
        named = named.join(links, "node", "left").select("shingle_set", F.coalesce("class", "node").alias("node"))
    classed = signed.select("doc_id", NAMED, "shingle_set", *carried).join(named, "shingle_set").withColumnRenamed("node", "class")
    classed = stored(classed, "classes")
    first = F.min(F.struct(F.isnull(NAMED).alias("unnamed"), NAMED, "doc_id")).alias("first")
    counts = classed.groupBy("class").agg(F.count("*").alias("class_size"), first)
    kept = (F.col("doc_id") == F.col("first.doc_id")).alias("kept")
    return classed.join(counts, "class").select(
        F.col(NAMED).alias("doc_id"), F.col(f"first.{NAMED}").alias("class_id"), "class_size", kept, *carried
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each class of near duplicates, even where ids are null or repeated."""
    everything = [*docs.columns, *(F.isnull(c) for c in docs.columns)]
    keyed = docs.withColumns({key: F.xxhash64(F.lit(i), *everything) for i, key in enumerate(ROW_KEYS)})
    kept = _classed(keyed, carried=ROW_KEYS).where("kept").select(*ROW_KEYS)
    # The join leaves equal rows side by side, so that dropping them moves nothing.
    return keyed.join(kept.hint("merge"), list(ROW_KEYS), "left_semi").dropDuplicates(list(ROW_KEYS)).drop(*ROW_KEYS)
