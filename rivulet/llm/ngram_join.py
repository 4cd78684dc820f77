"""Links documents whose sets of word n-grams are nearly the same.

Two sets that overlap in 85% of their union share at least 85% of each.  So the
first pass counts how many of a document's n-grams any other text has, and
lets go of documents with fewer: in most corpora nearly all.  The rest are
grouped by rare n-grams: sorted from the rarest on, two linked sets share one
within the part that may be missing from one of them.

Within a group, overlap counts are the product of the sparse matrix of
documents by n-grams with its transpose, taken for a block of rows at a time.
Sizes and counts tell which pairs are linked.  Only what connects documents is
kept, so rows of documents that already hang together are never worked out.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import staged, text_blocks
from rivulet.llm.components import components

NGRAM_WORDS = 4
PERCENT = 85
BUCKET_KEYS = 1 << 20
_HELD_KEYS = 1 << 20
_PRODUCT = 1 << 22
_KEY_BYTES = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: list[bytes], words: int = NGRAM_WORDS) -> list[np.ndarray]:
    """The sorted hashes of every text's distinct n-grams; fewer words make one of all of them, none make none.

    Each distinct word is hashed once; an n-gram's hash is a sum of its words'
    with a factor for each place.
    """
    split = [t.lower().split() for t in texts]
    coded = pa.array(itertools.chain.from_iterable(split), pa.binary()).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashes = hashes[coded.indices.to_numpy()]
    mixed = hashes[: max(len(hashes) - words + 1, 0)].copy()
    for k in range(1, words):
        mixed = mixed * _FACTOR + hashes[k : k + len(mixed)]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _FACTOR
    found, at = [], 0
    for own in split:
        if len(own) >= words:
            found.append(np.unique(mixed[at : at + len(own) - words + 1]))
        else:
            found.append(np.array([xxhash.xxh64_intdigest(b" ".join(own))] if own else [], np.uint64))
        at += len(own)
    return found


def _mark(grams: np.ndarray) -> int:
    """One number for a whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view(np.int64))


def set_sizes(docs: DataFrame, words: int = NGRAM_WORDS) -> DataFrame:
    """``doc_id, n_shingles, mark`` of every document; equal sets have equal marks."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_blocks(batch["text"]):
                found = [(len(g), _mark(g)) for g in ngram_sets(texts, words)]
                columns = [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), *columns], ["doc_id", "n_shingles", "mark"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, n_shingles long, mark long")


def shared_counts(docs: DataFrame, buckets: int, words: int = NGRAM_WORDS) -> DataFrame:
    """``mark, shared``: how many n-grams of each distinct set some other set has too, or slightly more.

    Every task packs the n-grams of many documents by hash, so that each bucket
    gets few rows.  An n-gram that several of these documents have is known to
    be shared and sent once for all of them; a very common one is no burden.
    N-grams are told apart by the bucket and 40 bits more.
    """
    names = ["bucket", "chunk", "marks", "known", "counts", "keys", "common"]
    schema = "bucket long, chunk long, marks binary, known binary, counts binary, keys binary, common binary"

    def packed(sets: dict[int, np.ndarray], chunk: int) -> pa.RecordBatch:
        marks = np.fromiter(sets, np.int64, len(sets))
        keys = np.concatenate([*sets.values(), np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
        order = np.argsort(keys)
        # Buckets are ranges of hashes.
        bucket = ((keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)
        bucket, keys, owner = bucket[order], keys[order], owner[order]
        same = keys[1:] == keys[:-1]
        again, several = np.append(False, same), np.append(same, False)
        common = several & ~again
        single = ~several & ~again
        rows = []
        used = np.flatnonzero(np.diff(bucket, prepend=-1))
        for low, high in zip(used.tolist(), [*used[1:].tolist(), len(keys)]):
            k, own, alone = keys[low:high], owner[low:high], single[low:high]
            # Keys follow their documents.
            by_owner = np.argsort(own[alone], kind="stable")
            here, place = np.unique(own, return_inverse=True)
            rows.append((
                int(bucket[low]), chunk, marks[here].tobytes(),
                np.bincount(place[~alone], minlength=len(here)).astype("<i4").tobytes(),
                np.bincount(place[alone], minlength=len(here)).astype("<i4").tobytes(),
                _narrow(k[alone][by_owner]), _narrow(k[common[low:high]]),
            ))
        types = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for _, texts in text_blocks(batch["text"]):
                for grams in ngram_sets(texts, words):
                    mark = _mark(grams)
                    if mark not in sets:
                        sets[mark] = grams
                        held += len(grams)
                if held > _HELD_KEYS:
                    yield packed(sets, chunk)
                    sets, chunk, held = {}, chunk + 1, 0
        yield packed(sets, chunk)

    def joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    def count(table: pa.Table) -> pa.Table:
        marks, counts = joined(table, "marks", "<i8"), joined(table, "counts", "<i4")
        keys, common = _wide(joined(table, "keys", "u1")), _wide(joined(table, "common", "u1"))
        total = joined(table, "known", "<i4").copy()
        if len(keys):
            entry = np.repeat(np.arange(len(marks)), counts)
            order = np.argsort(keys)
            keys, entry = keys[order], entry[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            own = marks[entry]
            # Copies of one set in several chunks do not make its n-grams shared.
            apart = np.minimum.reduceat(own, first) != np.maximum.reduceat(own, first)
            shared = np.repeat(apart | np.isin(keys[first], common), np.diff(first, append=len(keys)))
            total += np.bincount(entry[shared], minlength=len(marks)).astype(np.int32)
        cuts = np.cumsum([0, *(len(m) // 8 for m in table["marks"].to_pylist())]).tolist()
        return pa.table({
            "chunk": table["chunk"],
            "marks": pa.array([marks[a:b][total[a:b] > 0].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            "shared": pa.array([total[a:b][total[a:b] > 0].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        })

    def add(table: pa.Table) -> pa.Table:
        marks, place = np.unique(joined(table, "marks", "<i8"), return_inverse=True)
        total = np.bincount(place, joined(table, "shared", "<i4"), len(marks))
        return pa.table({"mark": marks, "shared": total.astype(np.int64)})

    found = docs.select("text").mapInArrow(pack, schema).groupBy("bucket").applyInArrow(count, "chunk long, marks binary, shared binary")
    return found.groupBy("chunk").applyInArrow(add, "mark long, shared long").groupBy("mark").agg(F.max("shared").alias("shared"))


def _narrow(keys: np.ndarray) -> bytes:
    """The low bytes of 64-bit numbers."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].tobytes()


def _wide(data: np.ndarray) -> np.ndarray:
    """Numbers of ``_narrow``."""
    keys = np.zeros((len(data) // _KEY_BYTES, 8), np.uint8)
    keys[:, :_KEY_BYTES] = data.reshape(-1, _KEY_BYTES)
    return keys.view("<u8").ravel()


def connected(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """A label for every set: the same for all that links connect.

    Rows of the product are worked out in blocks, each a sum over blocks of
    n-grams.  Members of the largest component so far need no row of their own:
    a link to them shows in the other document's row.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    start = np.cumsum(sizes) - sizes
    holders = np.searchsorted(start, np.argsort(column, kind="stable"), "right") - 1
    many = np.bincount(column, minlength=len(grams))
    begin = np.cumsum(many) - many
    cost = np.add.reduceat(many[column], start)
    label, done = np.arange(len(sets)), np.zeros(len(sets), bool)
    while True:
        left = np.flatnonzero(~done & (label != np.bincount(label).argmax()))
        if not len(left):
            return label
        # Blocks grow, since the first rows connect most of a dense group.
        fitting = min(int(np.searchsorted(np.cumsum(cost[left]), _PRODUCT)), _PRODUCT // len(sets), 2 * int(done.sum()))
        rows = left[: max(fitting, 1)]
        done[rows] = True
        entries = np.concatenate([column[start[r] : start[r] + sizes[r]] for r in rows])
        row = np.repeat(np.arange(len(rows)), sizes[rows])
        overlap = np.zeros(len(rows) * len(sets), np.int64)
        upto = np.cumsum(many[entries])
        cuts = np.unique(np.searchsorted(upto, np.arange(_PRODUCT, upto[-1] + _PRODUCT, _PRODUCT), "right"))
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(entries)]):
            some = entries[low:high]
            n = many[some]
            if len(some):
                at = np.arange(int(n.sum())) + np.repeat(begin[some] - (np.cumsum(n) - n), n)
                overlap += np.bincount(np.repeat(row[low:high], n) * len(sets) + holders[at], minlength=len(overlap))
        overlap = overlap.reshape(len(rows), len(sets))
        linked = (100 + percent) * overlap >= percent * (sizes[rows][:, None] + sizes)
        a, b = np.nonzero(linked)
        label = _merged(label, rows[a], b)


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the components of ``a`` and ``b``; a label is its smallest member."""
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(label, b, a)
        while (label[label] != label).any():
            label = label[label]
    return label


def candidate_groups(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``mark, root``: linked ``sets(mark, grams)`` have one root; sets without a possible partner have no row."""
    rows = sets.select("mark", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    often = rows.groupBy("gram").agg(F.count("*").alias("often")).where("often > 1")
    shared = rows.join(often, "gram").groupBy("mark", "n").agg(F.sort_array(F.collect_list(F.struct("often", "gram"))).alias("shared"))
    # N-grams of one set alone are the rarest, and use up what may be missing first.
    missing = F.expr(f"n - (n * {percent} + 99) div 100 + 1 - (n - size(shared))").cast("int")
    first = staged(shared.where(missing > 0).select("mark", F.explode(F.slice("shared", 1, missing)).alias("first")), "rare-ngrams")
    least = first.groupBy("first.gram").agg(F.min("mark").alias("b"))
    links = first.select("mark", "first.gram").join(least, "gram").select(F.col("mark").alias("a"), "b")
    return components(links.distinct()).select(F.col("node").alias("mark"), "root")


def _cell_links(cells: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the linked sets of every cell."""

    def link(table: pa.Table) -> pa.Table:
        marks = table["mark"].to_numpy()
        grams = table["grams"].combine_chunks()
        values, offsets = grams.values.to_numpy(), grams.offsets.to_numpy()
        label = connected([values[a:b] for a, b in zip(offsets, offsets[1:])], percent)
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": marks[moved], "b": marks[label[moved]]})

    return cells.select("root", "cell", "mark", "grams").groupBy("root", "cell").applyInArrow(link, "a long, b long")


def set_links(sets: DataFrame, percent: int = PERCENT, cell_keys: int = BUCKET_KEYS) -> DataFrame:
    """Links ``a, b`` between marks that connect all linked ``sets(mark, grams)``.

    A group with more than ``cell_keys`` n-grams is dealt into cells at random,
    and a few of its sets go to every cell.  That connects most of the group.
    Then the sets outside its largest component meet all others.
    """
    groups = candidate_groups(sets, percent)
    grouped = staged(sets.join(groups, "mark"), "ngram-groups")
    cells = grouped.groupBy("root").agg(F.ceil(F.sum(F.size("grams")) / cell_keys).alias("cells"))
    grouped = grouped.join(cells, "root")
    own = F.pmod(F.xxhash64("mark"), F.col("cells"))
    every = F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)
    everywhere = (F.col("cells") > 1) & (F.pmod(F.xxhash64("mark", F.lit(1)), 4 * F.col("cells")) == 0)
    dealt = grouped.withColumn("cell", F.explode(F.when(everywhere, every).otherwise(F.array(own))))
    links = staged(_cell_links(dealt, percent), "ngram-links")
    if cells.where("cells > 1").isEmpty():
        return links

    large = grouped.where("cells > 1").join(components(links).withColumnRenamed("node", "mark").withColumnRenamed("root", "part"), "mark", "left")
    large = staged(large.withColumn("part", F.coalesce("part", "mark")), "ngram-parts")
    parts = large.groupBy("root", "part").agg(F.count("*").alias("n")).groupBy("root").agg(F.max_by("part", "n").alias("main"))
    loose = large.join(parts, "root").where("part != main")
    chunks = loose.groupBy("root").agg(F.ceil(F.sum(F.size("grams")) / cell_keys).alias("chunks"))
    chunk = F.pmod(F.xxhash64("mark", F.lit(2)), F.col("chunks"))
    all_chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk")
    met = (
        large.join(chunks, "root").select("root", "mark", "grams", own.alias("own"), all_chunks)
        .union(loose.join(chunks, "root").select("root", "mark", "grams", F.explode(every).alias("own"), chunk.alias("chunk")))
        .dropDuplicates(["root", "mark", "own", "chunk"])
        .withColumn("cell", F.struct("own", "chunk"))
    )
    return links.union(_cell_links(met, percent))


def ngram_components(docs: DataFrame, words: int = NGRAM_WORDS, percent: int = PERCENT, cell_keys: int = BUCKET_KEYS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked when the n-grams both have are at least
    ``percent`` of those that one of them has.  A component is named by the
    smallest ``doc_id`` reachable over links, nulls aside.  ASCII letters are
    lower-cased and words end at ASCII white space.  A text with fewer words
    has one n-gram of all of them; null, empty and blank texts have none and
    stay alone.  Repeated rows each get a row.  No documents give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = staged(set_sizes(docs, words), "ngram-sizes")
    classes = sizes.where("n_shingles > 0").groupBy("mark", "n_shingles").agg(F.min("doc_id").alias("first"))
    total = sizes.select(F.sum("n_shingles")).first()[0] or 0
    shared = shared_counts(docs, min(total // BUCKET_KEYS + 1, 1 << 24), words)
    near = staged(classes.join(shared, "mark").where(100 * F.col("shared") >= percent * F.col("n_shingles")), "ngram-candidates")

    @F.arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([g.view(np.int64) for _, block in text_blocks(texts) for g in ngram_sets(block, words)], pa.list_(pa.int64()))

    @F.arrow_udf("long")
    def marks(grams: pa.Array) -> pa.Array:
        return pa.array([_mark(g.values.to_numpy().view(np.uint64)) for g in grams], pa.int64())

    # Rows with one doc_id may have different texts.
    texts = docs.join(near.select("mark", "first"), F.col("doc_id").eqNullSafe(F.col("first"))).select("mark", sets("text").alias("grams"))
    found = staged(texts.where(marks("grams") == F.col("mark")).dropDuplicates(["mark"]), "ngram-sets")
    roots = components(set_links(found, percent, cell_keys))
    named = classes.join(roots, F.col("mark") == F.col("node"), "left").select("mark", "first", F.coalesce("root", "mark").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(least, "root").select("mark", "component_id")
    return sizes.join(named, "mark", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
