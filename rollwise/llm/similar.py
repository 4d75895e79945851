"""Join documents that share most of their word sequences.

A document's set holds its runs of ``size`` words. Two documents link if the sets' intersection
is at least ``PERCENT`` percent of their union; documents that links connect form a component.

1. Tokens of a set are hashed into groups. Linked sets differ in a bounded number of tokens,
   each of which spoils one group at most. With more groups than that, several groups are the
   same in both. Sets that share a group's content are the only candidates, and a set that
   shares too few of its groups with any others links with nothing.
2. In each family of candidates, the counts of tokens by group are points of an R-tree. The
   sum of the smaller counts bounds the overlap of two sets, or of a set and a box of sets.
   Sets that no chain of passed bounds connects part into smaller families.
3. In these, pairs that pass the bound are verified on the sets themselves.

Equal sets are one point. Sets of a small family are much alike, so each travels as its
difference from the family's first set, and what two sets don't share follows from their
differences. A family of over ``FAMILY`` sets is dealt out in pairs of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.operators.components import connected_components
from rollwise.llm.words import map_blocks, mix, ngram_hashes, pack, repeats_in_rows, span_hashes, split_words, unpack
from rollwise.session import checkpoint_dir

FAMILY, LEAF, TREE_GROUPS, COARSE = 20_000, 32, 128, 4
#: Sets from this size on are counted by more groups too: their counts by ``TREE_GROUPS`` are so even
#: that any two long texts would pass the bound.
LONG, LONG_GROUPS = 1_500, 2_048
BLOCK_BYTES = 4 << 20
#: Sets must share more groups than this only if they can't share fewer; it fits seven bits.
MOST_NEEDED = 127
#: Counts of a group beyond this are taken as unbounded.
MOST_COUNTED = np.iinfo(np.uint16).max
#: Sizes at which a new class of sets begins; linked sets are in one class or in neighbouring ones.
CLASS_STARTS = [1]
while CLASS_STARTS[-1] < 1 << 40:
    CLASS_STARTS.append(max(CLASS_STARTS[-1] + 1, int(CLASS_STARTS[-1] * 1.5)))
CLASS_STARTS = np.array(CLASS_STARTS)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct runs of ``size`` words of each text, in order of rows.

    A text with fewer words has one token, all of it.
    """
    block = split_words(texts)
    words = block.hashes(fold=True)
    starts, hashes = ngram_hashes(block, words, size)
    rows = block.word_rows[starts]
    short = np.flatnonzero((block.counts > 0) & (block.counts < size))
    if len(short):
        rows = np.concatenate([rows, short])
        hashes = np.concatenate([hashes, ~span_hashes(words, block.first[short], block.first[short + 1])])
        order = np.argsort(rows, kind="stable")
        rows, hashes = rows[order], hashes[order]
    again, _ = repeats_in_rows(rows, hashes)
    if len(again):
        once = np.ones(len(rows), bool)
        once[again] = False
        rows, hashes = rows[once], hashes[once]
    return rows, hashes


def _set_ids(rows: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set and a number that equal sets share; 0 for an empty one."""
    sizes = np.bincount(rows, minlength=count)
    total = np.append(np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64))
    ends = np.cumsum(sizes)
    ids = mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64))
    return sizes, np.where(sizes > 0, ids, np.uint64(0)).view(np.int64)


def _group_counts(rows: np.ndarray, hashes: np.ndarray, count: int) -> pa.Array:
    """Tokens of each row's set in each group of the R-tree, packed."""
    groups = (mix(hashes) % np.uint64(TREE_GROUPS)).astype(np.int64)
    counts = np.bincount(rows * TREE_GROUPS + groups, minlength=count * TREE_GROUPS)
    return pack(np.minimum(counts, MOST_COUNTED).astype(np.uint16), np.arange(count + 1) * TREE_GROUPS)


def _long_counts(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Tokens of each long set in each of ``LONG_GROUPS`` groups, packed; empty for others, and where a byte can't hold a count."""
    long = np.flatnonzero(sizes >= LONG)
    place = np.full(len(sizes), -1)
    place[long] = np.arange(len(long))
    used = place[rows] >= 0
    groups = (mix(hashes[used]) % np.uint64(LONG_GROUPS)).astype(np.int64)
    counts = np.bincount(place[rows[used]] * LONG_GROUPS + groups, minlength=len(long) * LONG_GROUPS).reshape(-1, LONG_GROUPS)
    told = counts.max(axis=1, initial=0) <= np.iinfo(np.uint8).max
    widths = np.zeros(len(sizes), np.int64)
    widths[long[told]] = LONG_GROUPS
    return pack(counts[told].astype(np.uint8).ravel(), np.append(0, np.cumsum(widths)))


def _group_keys(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, classes: np.ndarray,
                percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for the content of each group of each set, as seen in these classes, and its row.

    The last array has the number of keys that each row shares with any set it links with, at least.
    """
    # Two sets of at most `largest` tokens that link differ in at most `differing` of them.
    largest = CLASS_STARTS[np.minimum(classes + 1, len(CLASS_STARTS) - 1)] - 1
    differing = 2 * largest * (100 - percent) // (100 + percent)
    spare = differing // 8 + 6
    groups = np.where((sizes > 0) & (classes >= 0) & (differing > 0), differing + spare, 0)
    first = np.cumsum(groups) - groups
    used = groups[rows] > 0
    rows, hashes = rows[used], hashes[used]
    place = first[rows] + (mix(hashes) % groups[rows].astype(np.uint64)).astype(np.int64)
    count = int(groups.sum())
    # The sum of 32 bits of each hash is exact in a float for up to two million tokens a group.
    content = np.bincount(place, (hashes >> np.uint64(32)).astype(float), minlength=count).astype(np.uint64)
    owner = np.repeat(np.arange(len(groups)), groups)
    filled = np.bincount(place, minlength=count) > 0
    # With fewer than `spare` empty groups, one that linked sets share has tokens in it.
    empties = np.bincount(owner[~filled], minlength=len(groups))
    told = filled | (empties >= spare)[owner]
    number = (np.arange(count) - first[owner]).astype(np.uint64)
    keys = mix(content ^ mix(number + (classes[owner].astype(np.uint64) << np.uint64(48)) + np.uint64(1)))
    return keys[told], owner[told], np.clip(spare - empties, 1, MOST_NEEDED)


def _signatures(batch: pa.RecordBatch, size: int, percent: int, buckets: int) -> pa.RecordBatch | None:
    """Group contents of the different sets of a block, packed by bucket of content."""
    rows, hashes = shingle_sets(batch.column("text"), size)
    if not len(rows):
        return None
    sizes, ids = _set_ids(rows, hashes, batch.num_rows)
    lone = np.zeros(batch.num_rows, bool)
    lone[np.unique(ids, return_index=True)[1]] = True
    sizes = np.where(lone, sizes, 0)
    home = np.searchsorted(CLASS_STARTS, sizes, side="right") - 1
    following = CLASS_STARTS[np.maximum(home, 0) + 1]
    visits = np.where((sizes > 0) & (100 * sizes >= percent * following), home + 1, -1)
    found = [_group_keys(rows, hashes, sizes, classes, percent) for classes in (home, visits)]
    keys, owners = (np.concatenate([part[place] for part in found]) for place in (0, 1))
    # The lowest bit tells the two classes of a set apart, as its keys are counted in each.
    needs = np.concatenate([2 * need[owner] + visit for visit, (_, owner, need) in enumerate(found)]).astype(np.uint8)
    if not len(keys):
        return None
    of_bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(of_bucket, kind="stable")
    present, first = np.unique(of_bucket[order], return_index=True)
    bounds = np.append(first, len(order))
    return pa.RecordBatch.from_pydict({"bucket": present, "keys": pack((keys[order] >> np.uint64(32)).astype(np.uint32), bounds),
                                       "sets": pack(ids[owners[order]], bounds), "needs": pack(needs[order], bounds)})


def _candidates(table: pa.Table) -> pa.Table:
    """Links from each set to the smallest one with an equal group, and how many groups each stands for.

    The smallest set of a group links with itself, so that its groups are counted too.
    """
    keys, sets, needs = (unpack(table.column(name), kind) for name, kind in
                         (("keys", np.uint32), ("sets", np.int64), ("needs", np.uint8)))
    ordered = np.sort(keys)
    shared = np.flatnonzero(np.isin(keys, ordered[1:][ordered[1:] == ordered[:-1]]))
    shared = shared[np.lexsort((sets[shared], keys[shared]))]
    keys, sets, needs = keys[shared], sets[shared], needs[shared]
    once = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))[:len(keys)]
    keys, sets, needs = keys[once], sets[once], needs[once]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    members = np.diff(np.append(first, len(keys)))
    least, several = np.repeat(sets[first], members), np.repeat(members > 1, members)
    found = pa.Table.from_pydict({"a": sets[several], "b": least[several], "need": needs[several].astype(np.int32)})
    return found.group_by(["a", "b", "need"]).aggregate([([], "count_all")]).rename_columns(["a", "b", "need", "groups"])


def _candidate_families(signatures: DataFrame) -> DataFrame:
    """Sets that may link with another, as node, and the family that shared groups connect them to."""
    found = signatures.groupBy("bucket").applyInArrow(_candidates, "a long, b long, need int, groups long").checkpoint()
    able = (found.groupBy("a", "need").agg(F.sum("groups").alias("shared"))
            .where(F.col("shared") >= F.shiftright("need", 1)).select(F.col("a").alias("node")).distinct())
    # A set that can't link may still be the one that others share a group with; it only connects them.
    links = found.select("a", "b").distinct().join(able, F.col("a") == F.col("node")).select("a", "b")
    return connected_components(links).join(able, "node").withColumnRenamed("label", "family")


class CountTree:
    """An R-tree of one level of boxes over points that count a set's tokens by group.

    Groups are also added up by ``COARSE``, which gives a weaker bound at less work.
    """

    def __init__(self, points: np.ndarray, counts: np.ndarray, sizes: np.ndarray, percent: int, long_counts: list[bytes]):
        self.counts, self.sizes, self.percent, self.long_counts = counts, sizes, percent, long_counts
        self.coarse = counts.reshape(len(counts), -1, COARSE).sum(axis=2, dtype=counts.dtype)
        self.points = points[np.lexsort((*self.coarse[points].T[:3], sizes[points]))]
        self.ordered = self.coarse[self.points]
        first = np.arange(0, len(points), LEAF)
        self.most = np.maximum.reduceat(self.ordered, first)
        self.least_size = np.minimum.reduceat(sizes[self.points], first)

    def _passes(self, counts: np.ndarray, mine: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
        bound = np.minimum(counts, mine) @ np.ones(len(mine), counts.dtype)
        return (100 + self.percent) * bound >= self.percent * (size + sizes)

    def near(self, point: int, is_open: np.ndarray) -> np.ndarray:
        """Open points whose set may overlap enough with that of ``point``."""
        size = self.sizes[point]
        boxes = np.flatnonzero(self._passes(self.most, self.coarse[point], size, self.least_size))
        places = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
        places = places[places < len(self.points)]
        places = places[is_open[self.points[places]]]
        found = self.points[places]
        passed = self._passes(self.ordered[places], self.coarse[point], size, self.sizes[found])
        found = found[passed]
        found = found[self._passes(self.counts[found], self.counts[point], size, self.sizes[found])]
        own = np.frombuffer(self.long_counts[point], np.uint8)
        if not len(own):
            return found
        stays = np.ones(len(found), bool)
        for place, other in enumerate(found):
            if theirs := self.long_counts[other]:
                bound = int(np.minimum(own, np.frombuffer(theirs, np.uint8)).sum())
                stays[place] = (100 + self.percent) * bound >= self.percent * (size + self.sizes[other])
        return found[stays]


def link_family(sizes: np.ndarray, counts: np.ndarray, long_counts: list[bytes], differences: list[np.ndarray] | None,
                percent: int) -> np.ndarray:
    """For each set, the first set of its component; every link between the sets counts.

    Without ``differences``, all pairs that pass the bound count as linked.
    """
    counts = np.where(counts == MOST_COUNTED, 1 << 20, counts).astype(np.float32)  # exact up to 2**24, and quick to add up
    differences = differences if (verify := differences is not None) else [np.zeros(0, np.uint64)] * len(sizes)
    lengths = np.array([len(each) for each in differences])
    tokens, numbers = np.unique(np.concatenate(differences), return_inverse=True)
    numbers = numbers.astype(np.int32)
    ends = np.cumsum(lengths)
    leaders, is_open, marked = np.arange(len(sizes)), np.ones(len(sizes), bool), np.zeros(len(tokens) + 1, np.int64)
    left = len(sizes)
    tree = CountTree(np.arange(left), counts, sizes, percent, long_counts)
    for leader in range(len(sizes)):
        if not is_open[leader]:
            continue
        is_open[leader] = False
        left -= 1
        waiting = [leader]
        while waiting and left:
            if 2 * left < len(tree.points):
                tree = CountTree(np.flatnonzero(is_open), counts, sizes, percent, long_counts)
            point = waiting.pop()
            near = tree.near(point, is_open)
            if not len(near):
                continue
            if not verify:
                leaders[near] = leader
                is_open[near] = False
                left -= len(near)
                waiting += near.tolist()
                continue
            own = numbers[ends[point] - lengths[point]:ends[point]]
            marked[own] = 1
            theirs = lengths[near]
            starts = np.cumsum(theirs) - theirs
            members = numbers[np.repeat(ends[near] - theirs - starts, theirs) + np.arange(theirs.sum())]
            total = np.append(0, np.cumsum(marked[members]))
            marked[own] = 0
            differing = len(own) + theirs - 2 * (total[starts + theirs] - total[starts])
            both = sizes[point] + sizes[near]  # the overlap is (both - differing) / 2, the union (both + differing) / 2
            linked = near[100 * (both - differing) >= percent * (both + differing)]
            leaders[linked] = leader
            is_open[linked] = False
            left -= len(linked)
            waiting += linked.tolist()
    return leaders


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Set size and component of each document, as doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links reach, the document's own included. Words
    are compared with A to Z in lower case. A text without words has an empty set and links with
    nothing. Repeated rows have equal sets, so they share a component.
    """
    labelled = _label_rows(docs, size, percent)
    least = (labelled.where("n_shingles > 0").groupBy(F.col("label").alias("of_label"))
             .agg(F.min("doc_id").alias("component_id")))
    return (labelled.join(least, (F.col("label") == F.col("of_label")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _label_rows(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and label of each row; linked rows have one label."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, hashes = shingle_sets(batch.column("text"), size)
        sizes, ids = _set_ids(rows, hashes, batch.num_rows)
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                                           "n_shingles": sizes, "set_id": ids,
                                           "counts": _group_counts(rows, hashes, batch.num_rows),
                                           "long_counts": _long_counts(rows, hashes, sizes)})

    measured = map_blocks(plain.withColumn("text_hash", F.xxhash64("text")), measure,
                          "doc_id long, text_hash long, n_shingles long, set_id long, counts binary, long_counts binary").checkpoint()
    families = _candidate_families(map_blocks(plain, lambda batch: _signatures(batch, size, percent, buckets),
                                              "bucket int, keys binary, sets binary, needs binary", size=BLOCK_BYTES))
    rough = measured.join(families, F.col("set_id") == F.col("node")).select(
        "set_id", "family", F.col("n_shingles").alias("size"), "counts", "long_counts", F.lit(None).cast("binary").alias("difference"))
    families = _link_families(rough.dropDuplicates(["set_id"]), families, percent).withColumnRenamed("label", "family")
    differences = _differences(plain, measured, families, size)
    verified = _link_families(differences, families, percent)

    return (measured.join(verified, F.col("set_id") == F.col("node"), "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("label", "set_id").alias("label")))


def _differences(plain: DataFrame, measured: DataFrame, families: DataFrame, size: int) -> DataFrame:
    """The sets of all families, as counts and as their difference from the family's first set."""
    # One document stands for all with its set.
    standing = (measured.groupBy("set_id").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("of_doc"))
                .join(families, F.col("set_id") == F.col("node")).select("of_doc", "set_id", "family"))
    texts = plain.join(standing, F.coalesce("doc_id", F.lit(-1)) == F.col("of_doc")).select("text", "set_id", "family")
    firsts = texts.where("set_id = family").groupBy("family").agg(F.first("text").alias("first_text"))

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, hashes = shingle_sets(batch.column("text"), size)
        sizes, ids = _set_ids(rows, hashes, batch.num_rows)
        _, leads, of_row = np.unique(batch.column("family").to_numpy(), return_index=True, return_inverse=True)
        first_rows, first_hashes = shingle_sets(batch.column("first_text").take(pa.array(leads)), size)
        first_sizes = np.bincount(first_rows, minlength=len(leads))
        # Tokens of a row and of its family's first set; those that occur twice are in both.
        spread = first_sizes[of_row]
        begins = (np.cumsum(first_sizes) - first_sizes)[of_row] - (np.cumsum(spread) - spread)
        tokens = np.concatenate([hashes, first_hashes[np.repeat(begins, spread) + np.arange(spread.sum())]])
        owners = np.concatenate([rows, np.repeat(np.arange(batch.num_rows), spread)])
        _, shared = repeats_in_rows(owners, tokens)
        alone = np.ones(len(tokens), bool)
        alone[shared] = False
        order = np.flatnonzero(alone)[np.argsort(owners[alone], kind="stable")]
        bounds = np.append(0, np.cumsum(np.bincount(owners[order], minlength=batch.num_rows)))
        table = pa.RecordBatch.from_pydict({"set_id": batch.column("set_id"), "family": batch.column("family"), "size": sizes,
                                            "counts": _group_counts(rows, hashes, batch.num_rows),
                                            "long_counts": _long_counts(rows, hashes, sizes),
                                            "difference": pack(tokens[order], bounds)})
        return table.filter(pa.array(ids == batch.column("set_id").to_numpy()))

    return map_blocks(texts.join(firsts, "family"), compare, "set_id long, family long, size long, counts binary, long_counts binary, difference binary")


def _link_families(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """The smallest set that links reach from each linked set of these families, as node and label.

    Large families are linked in pairs of blocks, whose components are then joined.
    """
    parts = (families.groupBy("family").count().where(F.col("count") > FAMILY)
             .select(F.col("family").alias("of_family"), F.ceil(F.col("count") / FAMILY).cast("int").alias("blocks")).checkpoint())
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    dealt = (sets.join(parts, F.col("family") == F.col("of_family"), "left")
             .withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", F.explode(other))
             .select("set_id", "size", "counts", "long_counts", "difference", "family", F.least("own", "other").alias("one"),
                     F.greatest("own", "other").alias("two")))

    def link(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        known = table.column("difference").null_count == 0
        leaders = link_family(
            table.column("size").to_numpy(), unpack(table.column("counts"), np.uint16).reshape(-1, TREE_GROUPS),
            table.column("long_counts").to_pylist(),
            [np.frombuffer(each, np.uint64) for each in table.column("difference").to_pylist()] if known else None, percent)
        linked = leaders != np.arange(len(ids))
        return pa.Table.from_pydict({"a": ids[linked], "b": ids[leaders[linked]]})

    links = dealt.groupBy("family", "one", "two").applyInArrow(link, "a long, b long").checkpoint()
    if not parts.isEmpty():
        return connected_components(links)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("label"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one row of each component only, that of the smallest doc_id; null ids come last.

    Rows are told apart by id and text, as ids may repeat or be null. Texts without words stay.
    """
    texts = (_label_rows(docs, size, percent).where("n_shingles > 0").groupBy("label", "doc_id", "text_hash")
             .agg(F.count("*").alias("rows")).withColumn("place", F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_hash")))
    first = texts.groupBy(F.col("label").alias("of_label")).agg(F.min("place").alias("first"))
    marked = (texts.join(first, F.col("label") == F.col("of_label")).withColumn("_stays", F.col("place") == F.col("first"))
              .where("not _stays or rows > 1").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"), "_stays")
              .checkpoint())

    whole = docs.select(F.struct("*").alias("row"))

    def is_marked() -> Column:
        return whole["row.doc_id"].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(whole["row.text"]) == F.col("_text"))

    repeated = marked.where("_stays")
    kept = whole.join(marked, is_marked(), "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(whole.join(repeated, is_marked()).dropDuplicates(["_id", "_text"]).select("row"))
    return kept.select("row.*")
