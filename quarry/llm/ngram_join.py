"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two texts link when their shingle sets have a Jaccard similarity of 3/4 or more.
Sets of sizes p and q that link differ in at most (p + q) / 7 shingles. The join
turns this into equality of short keys:

- Size bands keep apart sets that are too different in size to link. Each set
  joins its own band and the next smaller one.
- In each of the two, a hash deals the shingles to numbered segments. Of any
  (p + q) / 7 + 1 segments that a set fills, at least one is the same in a set
  it links with. So each set gives as keys its first that many filled segments.
- The keys are allocated by cost. A first pass counts the keys of all filled segments.
  All sets then put theirs in one order, keys that no other document has first and the
  most frequent ones last, and only the first ones of that order count. Sets that link
  still share one of these, while documents that only share a passage mostly do not meet.
- A set that fills too few segments also gives its segments with each one-shingle
  deletion, which cover two differences each, and if these are too few as well its
  rarest single shingles. Sets that link always share a key at the first of these
  levels where either of them has enough.

Documents that share a key are compared exactly: each first with the least document
that it shares a key with. Where this leaves the documents of a key in different
components, they are compared with its least and greatest document. Those of keys
that are still apart are compared in pairs where a key has few documents. Elsewhere they
meet once more by their rarest shingles, by exact counts, so that documents which only
share a passage do not become pairs.

NULL and empty texts have no shingles and link with nothing; a text of fewer than
five words is one shingle. Repeated rows and copies link. A row with a NULL id is
reported but linked with nothing. Texts are read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bits import bit_table, may_contain, split_rows
from quarry.llm.components import components, merge_components
from quarry.llm.tokens import drop_tokenizers
from quarry.llm.words import Words, blocks, hash_words, mix, ngrams
from quarry.session import materialize

SHINGLE = 5
#: Bytes of text that are hashed at a time. Every shingle gives several keys, each with its own working arrays.
TEXT_BYTES = 200_000
#: Bytes of text after which a task gives free memory back.
RELEASE_BYTES = 2_000_000
#: Pairs that are compared by their counts at a time; each takes some 8 kB.
PAIRS = 1000

#: Bits of a key. Equal keys of different segments only cost a comparison.
KEY_BITS = 48
#: Documents from which on a key counts as frequent.
FREQUENT = 8
#: Documents of a key that may meet in pairs; those of larger keys meet by rare shingles.
FEW = 8
#: Keys that a task sorts at a time, and about as many as are counted together.
SORTED_KEYS = 500_000
#: Parts of the hash range whose shingle counts tell most unlike sets apart.
PARTS = 256

#: Least set size of each band: a set links at most with the bands beside its own.
BANDS = [1]
while BANDS[-1] < 2**40:
    BANDS.append(-(-4 * BANDS[-1] // 3))
BANDS = np.array(BANDS)
#: Segments for the sets of a band and the next, so that most sets fill enough of them.
SEGMENTS = np.ceil(0.65 * BANDS).astype(np.int64)


def shingle_sets(text: pa.Array) -> Words:
    """Sorted distinct shingles of each text."""
    grams = ngrams(hash_words(text), SHINGLE)
    row = grams.row_of()
    order = np.lexsort((grams.hashes, row))
    h, row = grams.hashes[order], row[order]
    first = np.ones(len(h), bool)
    first[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return Words(h[first], np.searchsorted(row[first], np.arange(len(grams.rows))))


def _sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[rows[1:]] - total[rows[:-1]]


def _texts(batches):
    """The texts of a task in small blocks. Its worker may have tokenized before, and would keep that memory."""
    drop_tokenizers()
    return blocks(batches, size=TEXT_BYTES, release=RELEASE_BYTES)


def _profile(batches):
    for batch in _texts(batches):
        sets = shingle_sets(batch.column("text"))
        prints = [_sums(x, sets.rows).view(np.int64) for x in (sets.hashes, mix(sets.hashes))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sets.counts), *map(pa.array, prints)], ["id", "n_shingles", "print_a", "print_b"]
        )


def _segments(row, part, h, n_rows):
    """Filled segments: their row, sum and number of shingles, key salt, the filled ones of each row, and members."""
    order = np.lexsort((part, row))
    row, part, h = row[order], part[order], h[order]
    start = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (part[1:] != part[:-1])]) if len(h) else np.empty(0, int)
    size = np.diff(np.append(start, len(h)))
    total = np.add.reduceat(h, start) if len(start) else np.empty(0, np.uint64)
    of = row[start]
    member = np.repeat(np.arange(len(start)), size), h
    return of, total, size, part[start].astype(np.uint64), np.bincount(of, minlength=n_rows), member


def _keys(total, salt, band, level):
    tag = mix(salt * np.uint64(8) + np.uint64(level) + (band.astype(np.uint64) << np.uint64(40)))
    return mix(total + tag) >> np.uint64(64 - KEY_BITS)


def join_keys(sets: Words, cost=None) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)``: the keys by which linked sets find each other.

    ``cost`` gives a number for each key, by which all sets choose theirs; keys of cost 0
    are in no other set and left out. Without it all keys that could be chosen are returned.
    """
    n, n_rows = sets.counts, len(sets.counts)
    row_of, h = sets.row_of(), sets.hashes
    own = np.searchsorted(BANDS, n, "right") - 1
    out = []

    def give(of, key, most=None):
        """Add keys, of each row only its ``most`` cheapest ones."""
        if cost is not None:
            price = cost(key)
            if most is not None:
                order = np.lexsort((key, price, of))
                of, key, price = of[order], key[order], price[order]
                first = np.arange(len(of)) - np.searchsorted(of, of) < most[of]
                of, key, price = of[first], key[first], price[first]
            of, key = of[price > 0], key[price > 0]
        out.append((of, key))

    for lower in (0, 1):
        band = own - lower
        largest = BANDS[own] - 1 if lower else 4 * n // 3
        need = (n + largest) // 7 + 1
        live = (n > 0) & (band >= 0)
        count = SEGMENTS[np.maximum(band, 0)].astype(np.uint64)
        part = ((h >> np.uint64(32)) * count[row_of] >> np.uint64(32)).astype(np.int64)
        keep = live[row_of]
        of, total, size, salt, filled, (segment, member) = _segments(row_of[keep], part[keep], h[keep], n_rows)
        give(of, _keys(total, salt, band[of], 0), need)
        short = live & (filled < need)
        some = short[of]
        give(of[some], _keys(total[some], salt[some], band[of[some]], 1))
        rest = some[segment] & (size[segment] > 1)
        segment, member = segment[rest], member[rest]
        give(of[segment], _keys(total[segment] - member, salt[segment], band[of[segment]], 1))
        short &= np.bincount(of[size > 1], minlength=n_rows) <= (need - 1) // 2
        keep = short[row_of]
        give(row_of[keep], _keys(h[keep], np.zeros(keep.sum(), np.uint64), band[row_of[keep]], 3), n // 4 + 1)
    return np.concatenate([r for r, _ in out]), np.concatenate([k for _, k in out])


def _emit_keys(shared=None, frequent=None):
    """Keys of each text; exact copies within a task give theirs once."""

    def emit(batches):
        seen = set()
        cost = None
        if shared is not None:
            cost = lambda key: may_contain(shared.value, key).astype(np.int8) + may_contain(frequent.value, key)
        for batch in _texts(batches):
            sets = shingle_sets(batch.column("text"))
            prints = zip(sets.counts.tolist(), _sums(mix(sets.hashes), sets.rows).tolist())
            fresh = np.zeros(len(batch), bool)
            for i, p in enumerate(prints):
                if p not in seen:
                    seen.add(p)
                    fresh[i] = True
            keep = fresh[sets.row_of()]
            rows = np.concatenate([[0], np.cumsum(np.where(fresh, sets.counts, 0))])
            row, key = join_keys(Words(sets.hashes[keep], rows), cost)
            keys = pa.array(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([keys, batch.column("id").take(pa.array(row))], ["key", "id"])

    return emit


def _key_lists(ranges: int):
    """The keys of all texts as sorted lists, one for each of equal ranges of keys and some texts.

    Nearly all keys are in one text only, so rows of their own would cost far more than they hold.
    A list has a key ``FREQUENT`` times at most.
    """

    def pack(keys: list[np.ndarray]) -> pa.RecordBatch:
        key, times = np.unique(np.concatenate(keys), return_counts=True)
        key = np.repeat(key, np.minimum(times, FREQUENT))
        part = (key >> (KEY_BITS - 32)) * ranges >> 32
        start = np.flatnonzero(np.diff(part, prepend=-1))
        data = key.astype("<i8").tobytes()
        cuts = (np.append(start, len(key)) * 8).tolist()
        lists = pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(part[start]), lists], ["part", "keys"])

    def emit(batches):
        some, n = [], 0
        for batch in _emit_keys()(batches):
            some.append(batch.column("key").to_numpy())
            n += len(batch)
            if n >= SORTED_KEYS:
                yield pack(some)
                some, n = [], 0
        if n:
            yield pack(some)

    return emit


def _shared_keys(lists: pa.Table) -> pa.Table:
    """The keys that the lists of a range have more than once, with their number."""
    keys = np.concatenate([np.frombuffer(x.as_buffer(), "<i8") for x in lists.column("keys")])
    key, times = np.unique(keys, return_counts=True)
    return pa.table({"key": key[times > 1], "count": times[times > 1]})


def _emit_sets(wanted):
    """Shingle sets of the wanted documents, and how many shingles lie in each part of the hash range."""

    def emit(batches):
        for batch in _texts(batches):
            there = pa.array(may_contain(wanted.value, batch.column("mark").to_numpy().view(np.uint64)))
            batch = batch.filter(there)
            if len(batch):
                sets = shingle_sets(batch.column("text"))
                data = sets.hashes.astype("<u8").tobytes()
                cuts = (sets.rows * 8).tolist()
                packed = pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
                part = sets.row_of() * PARTS + (sets.hashes >> np.uint64(56)).astype(np.int64)
                counts = np.bincount(part, minlength=len(batch) * PARTS)
                counts = np.minimum(counts, 2**16 - 1).astype("<u2").reshape(-1, PARTS)
                counts = pa.array([c.tobytes() for c in counts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id"), packed, counts], ["id", "shingles", "counts"])

    return emit


def _may_link(batches):
    """Drop pairs whose counts alone differ by more than linked sets can."""
    for batch in batches:
        for begin in range(0, len(batch), PAIRS):
            some = batch.slice(begin, PAIRS)
            a, b = (
                np.frombuffer(b"".join(some.column(c).to_pylist()), "<u2").reshape(-1, PARTS).astype(np.int64)
                for c in ("set_a", "set_b")
            )
            sizes = some.column("n_a").to_numpy() + some.column("n_b").to_numpy()
            near = 7 * np.abs(a - b).sum(axis=1) <= sizes
            yield some.select(["a", "b"]).filter(pa.array(near))


def _similar(batches):
    """The pairs whose sets overlap enough, counted exactly."""
    for batch in blocks(batches, "set_a"):
        sets = [batch.column(c).to_pylist() for c in ("set_a", "set_b")]
        keep = []
        for a, b in zip(*(map(lambda x: np.frombuffer(x, "<u8"), side) for side in sets)):
            merged = np.sort(np.concatenate([a, b]))
            both = int((merged[1:] == merged[:-1]).sum())
            keep.append(100 * both >= 75 * (len(merged) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _list_shingles(batches):
    """One row for each shingle of each set, with the set's other columns."""
    for batch in blocks(batches, "shingles", TEXT_BYTES):
        sets = batch.column("shingles").to_pylist()
        row = np.repeat(np.arange(len(sets)), [len(x) // 8 for x in sets])
        others = batch.drop_columns("shingles").take(pa.array(row))
        yield others.append_column("shingle", pa.array(np.frombuffer(b"".join(sets), "<i8")))


def _rarest(shingles: DataFrame) -> DataFrame:
    """The shingles of each set of which a linked set has at least one among its own.

    ``shingles`` are those that other components have too, with their number of ``rows``. In the
    order of this number, linked sets meet before either has fewer shingles left than they must
    have in common. ``rest`` is what is left. A set with too few shared shingles has none here.
    """
    from_last = Window.partitionBy("id", "of").orderBy(F.desc("rows"), F.desc("shingle"))
    return shingles.withColumn("rest", F.dense_rank().over(from_last)).where("4 * rest >= 3 * n")


def _verify(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough.

    Counts by part of the hash range rule out most pairs before whole sets move.
    """
    if pairs.isEmpty():
        return pairs

    def compare(pairs: DataFrame, sets: DataFrame, column: str, test) -> DataFrame:
        size = F.octet_length("shingles") / 8
        side = lambda c: sets.select(F.col("id").alias(c), size.cast("bigint").alias(f"n_{c}"), F.col(column).alias(f"set_{c}"))
        joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "set_a", "set_b")
        return materialize(joined.mapInArrow(test, pairs.select("a", "b").schema).distinct())

    close = compare(pairs, sets, "counts", _may_link)
    ends = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return compare(close, sets.join(ends, "id", "left_semi"), "shingles", _similar)


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the least id that a chain of links reaches.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    profile = texts.mapInArrow(_profile, f"id {id_type}, n_shingles bigint, print_a bigint, print_b bigint")
    profile = materialize(profile)
    same = ["n_shingles", "print_a", "print_b"]
    filled = profile.where("id is not null and n_shingles > 0")
    copies = filled.groupBy(*same).agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b <> last")
    links = filled.join(copies, same).where("id <> b").select(F.col("id").alias("a"), "b")

    known = texts.where("id is not null")
    n_shingles = profile.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    lists = known.mapInArrow(_key_lists(1 + n_shingles // SORTED_KEYS), "part bigint, keys binary")
    keys = materialize(lists.groupBy("part").applyInArrow(_shared_keys, "key bigint, count bigint"))
    schema = f"key bigint, id {id_type}"
    tables = bit_table(keys.select("key")), bit_table(keys.where(F.col("count") >= FREQUENT).select("key"))
    dealt = materialize(known.mapInArrow(_emit_keys(*tables), schema))
    least, most = F.min("id").alias("low"), F.max("id").alias("high")
    owners = dealt.groupBy("key").agg(least, most, F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"))
    # of keys with the same documents, one is enough
    owners = owners.where("low <> high").groupBy("low", "high", "n", "who").agg(F.min("key").alias("key"))
    members = materialize(dealt.join(owners.select("key", "low", "high", F.col("n").alias("docs")), "key"))
    wanted = bit_table(members.select(F.xxhash64("id")).distinct())
    sets = known.select("id", "text", F.xxhash64("id").alias("mark"))
    sets = materialize(sets.mapInArrow(_emit_sets(wanted), f"id {id_type}, shingles binary, counts binary"))

    def compare(pairs: DataFrame, tried: DataFrame | None) -> DataFrame:
        pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))

    tried = compare(members.groupBy(F.col("id").alias("b")).agg(F.min("low").alias("a")), None)
    found = materialize(components(materialize(links.unionByName(_verify(sets, tried)))))

    sizes = profile.groupBy("id").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))

    def apart(rows: DataFrame, by: str) -> DataFrame:
        """The rows of groups whose documents are in different components, each with the least of these."""
        first, last = F.min("component").alias("first"), F.max("component").alias("last")
        groups = rows.groupBy(by).agg(first, last, F.count("*").alias("rows")).where("first <> last")
        return rows.join(groups.select(by, "first", "rows"), by)

    def members_apart(rows: DataFrame) -> DataFrame:
        """The documents of keys that are still in different components, with these and their sizes."""
        rows = rows.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        return materialize(apart(rows, "key").join(sizes, "id"))

    def across(one: DataFrame, rows: DataFrame, by: str, test: str = "true") -> DataFrame:
        """Pairs of a group's documents that are in different components and near in size."""
        other = rows.select(by, *[F.col(c).alias(f"{c}_b") for c in rows.columns if c != by])
        near = "component <> component_b and 4 * most >= 3 * least_b and 4 * most_b >= 3 * least"
        return one.join(other, by).where(f"{near} and {test}").select(F.col("id").alias("a"), F.col("id_b").alias("b"))

    def result() -> DataFrame:
        return profile.select("id", "n_shingles").join(found, "id", "left").select(
            F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
        )

    split = members_apart(members)
    if split.isEmpty():
        return result()
    ends = compare(across(split.where("id = low or id = high"), split, "key"), tried)
    found = merge_components(found, _verify(sets, ends))
    split = members_apart(split.select("key", "id", "docs"))
    if split.isEmpty():
        return result()
    few = split.where(F.col("docs") <= FEW)
    many = split.where(F.col("docs") > FEW).select("id", "component", "least", "most").distinct()
    size = (F.octet_length("shingles") / 8).cast("bigint").alias("n")
    # the hash tells sets with the same id apart
    many = many.join(sets, "id").select(*many.columns, F.xxhash64("shingles").alias("of"), size, "shingles")
    schema = many.select(*many.columns[:-1], F.lit(0).cast("bigint").alias("shingle")).schema
    rarest = materialize(_rarest(apart(materialize(many.mapInArrow(_list_shingles, schema)), "shingle")))
    enough = "7 * least(rest, rest_b) >= 3 * (n + n_b) and (component_b = first or id < id_b)"
    pairs = across(few, few, "key", "id < id_b").union(across(rarest.where("component <> first"), rarest, "shingle", enough))
    found = merge_components(found, _verify(sets, compare(pairs, tried.unionByName(ends))))
    return result()


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the least id, from each group of linked ones.

    Of rows that share an id the one with the least text stays. Rows without an id or without
    words stay. All columns stay as they are.
    """
    linked = link_documents(docs, id_col, text_col)
    ids = linked.groupBy(F.col(id_col).alias("key")).agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    ids = materialize(ids)
    gone = ids.where("key <> first").select("key")
    repeated = ids.where("key = first and rows > 1").select("key")
    some, rest = split_rows(docs, F.xxhash64(id_col), gone.union(repeated).select(F.xxhash64("key")))
    some = some.join(gone, some[id_col] == gone["key"], "left_anti")
    if repeated.isEmpty():
        return rest.unionByName(some)
    once = rest.unionByName(some.join(repeated, some[id_col] == repeated["key"], "left_anti"))
    several = some.join(repeated, some[id_col] == repeated["key"], "left_semi")
    row = F.min_by(F.struct(*docs.columns), F.coalesce(F.col(text_col), F.lit("")))
    return once.unionByName(several.groupBy(id_col).agg(row.alias("row")).select("row.*"))


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Every document with its shingle count and its group of near-duplicates."""
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
