"""Documents with nearly the same words: a similarity join on word shingles.

Two texts are linked if their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. Candidates come from MinHash banding: a text is a leaf
in each of several tries, under a node that is a hash of a few min-hashes. Texts
under a common node are candidates. All nodes are equally deep, as deep as a pair
at the threshold still meets in some trie with the recall that is asked for. Each
candidate pair is then checked on the full shingle sets.

Copies of a text are one text throughout, so a group of copies, however large,
is one leaf. A large family of different texts is connected first, by few of its
pairs; then all its pairs are compared, part by part, to count each text's links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.decontaminate import words_of
from tapewatch.llm.work import saved, text_slices

SHINGLE = 5
TREES = 16
DEEPEST = 8
#: Different texts under a node that are all compared with each other before families are known.
BLOCK = 16
#: Texts of a large family that are compared at once with as many others.
PART = 128
#: Min-hashes of which four bits each are kept in a sketch. Pairs that differ in more of them than a similar pair does by five deviations aren't checked.
SKETCHED = 64
DEVIATIONS = 5
EACH_FOURTH = 0x1111111111111111
#: Texts whose connections a task remembers.
REMEMBERED = 1_000_000
#: Parities kept of a text's shingle set, a bit for each group of hashes.
PARITIES = 1024


def prefix_length(threshold: float, recall: float, trees: int = TREES, deepest: int = DEEPEST) -> int:
    """The longest prefix at which a pair of this similarity still meets in one of
    the tries with this probability."""
    length = deepest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingle_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """64-bit hashes of all shingles, how many each text has, and a digest of each
    text's words. A text under five words is one shingle; without words it has none."""
    split = [words_of(text) for text in texts]
    digests = [hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else b"" for words in split]
    lengths = np.array([len(words) for words in split], np.int64)
    padded = [words if len(words) >= SHINGLE or not words else words + [b""] * (SHINGLE - len(words)) for words in split]
    flat = pa.array([word for words in padded for word in words], pa.binary()).dictionary_encode()
    words = np.array([xxhash.xxh3_64_intdigest(word) for word in flat.dictionary.to_pylist()], np.uint64)
    if not len(words):
        return np.zeros(0, np.uint64), lengths * 0, digests
    codes = words[flat.indices.to_numpy(zero_copy_only=False)]
    sizes = np.where(lengths > 0, np.maximum(lengths, SHINGLE), 0)
    mixed = codes[: len(codes) - SHINGLE + 1].copy()
    for step in range(1, SHINGLE):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[step : len(codes) - SHINGLE + 1 + step]
        mixed ^= mixed >> np.uint64(29)
    count = np.where(sizes > 0, sizes - SHINGLE + 1, 0)
    starts = np.cumsum(sizes) - sizes
    inside = np.repeat(starts - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return mixed[inside] * np.uint64(0xBF58476D1CE4E5B9), count, digests


def signatures(hashes: np.ndarray, count: np.ndarray, prefix: int, trees: int = TREES) -> tuple[np.ndarray, np.ndarray]:
    """For each text that has shingles: its node in each trie, and the sketch of its
    min-hashes in 64-bit words."""
    rng = np.random.default_rng(20)
    own = count[count > 0]
    starts = np.cumsum(own) - own
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    nodes = np.zeros((len(own), trees), np.uint64)
    bits = np.zeros((len(own), SKETCHED // 16), np.uint64)
    for tree in range(trees):
        nodes[:, tree] = tree + 1
        for level in range(prefix):
            factor, term = rng.integers(1 << 32, size=2, dtype=np.uint64).astype(np.uint32)
            values = low * (factor | np.uint32(1))
            values ^= values >> np.uint32(15)
            values *= np.uint32(0x2C1B3C6D)
            least = np.minimum.reduceat(values + term, starts).astype(np.uint64) if len(own) else np.zeros(0, np.uint64)
            nodes[:, tree] = (nodes[:, tree] ^ least) * np.uint64(0x9E3779B97F4A7C15)
            nodes[:, tree] ^= nodes[:, tree] >> np.uint64(31)
            word, place = divmod((tree * prefix + level) % SKETCHED, 16)
            bits[:, word] ^= (least * np.uint64(0x9E3779B1) >> np.uint64(17) & np.uint64(15)) << np.uint64(4 * place)
    return nodes, bits


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether a set has an odd number of shingles in each group of hashes, in 64-bit
    words. Two sets differ in at least as many shingles as in parities."""
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % PARITIES, minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signed(docs: DataFrame, prefix: int, id_col: str, text_col: str) -> DataFrame:
    """`doc_id`, `raw` (a hash of the text as it is), `words` (digest of its words),
    `size` (different shingles), `nodes`, `bits`, `odd` (parities), for documents that
    have words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(2)):
                hashes, count, digests = shingle_hashes(part)
                nodes, bits = signatures(hashes, count, prefix)
                sets = [np.unique(x) for x in np.split(hashes, np.cumsum(count)[:-1]) if len(x)]
                odd = np.array([parities(x) for x in sets], np.int64).reshape(len(sets), PARITIES // 64)
                some = pa.array(np.flatnonzero(count > 0) + at)
                trees, sketch, parity = (pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.reshape(-1).view(np.int64))) for x in (nodes, bits, odd))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(some), batch.column(1).take(some), pa.array([x for x in digests if x], pa.binary()), pa.array(map(len, sets), pa.int64()), trees, sketch, parity],
                    names=["doc_id", "raw", "words", "size", "nodes", "bits", "odd"])
                at += len(part)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("raw"), text_col).mapInArrow(
        sign, "doc_id bigint, raw bigint, words binary, size bigint, nodes array<bigint>, bits array<bigint>, odd array<bigint>")


def shingle_sets(docs: DataFrame, text_col: str) -> DataFrame:
    """`words` (digest) and `shingles` (hashes, once each) of texts."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                hashes, count, digests = shingle_hashes(part)
                sets = [np.unique(x).view(np.int64) for x in np.split(hashes, np.cumsum(count)[:-1])]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))], names=["words", "shingles"])

    return docs.select(text_col).mapInArrow(collect, "words binary, shingles array<bigint>")


def spanning(links: DataFrame) -> DataFrame:
    """Links that connect what `links` does, at most one less than there are texts
    in each `group`."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[bytes, bytes] = {}
        group = None

        def root(text: bytes) -> bytes:
            while (higher := above.setdefault(text, text)) != text:
                above[text] = text = above[higher]
            return text

        for batch in batches:
            kept = []
            for a, b, own in zip(*(batch[name].to_pylist() for name in ("a", "b", "group")), strict=True):
                # A new group, or very many texts: starting again only keeps a few more links.
                if own != group or len(above) > REMEMBERED:
                    group = own
                    above.clear()
                first, second = root(a), root(b)
                if first != second:
                    above[max(first, second)] = min(first, second)
                    kept.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[side] for x in kept], pa.binary()) for side in (0, 1)], names=["a", "b"])

    return links.repartition("group").sortWithinPartitions("group").mapInArrow(trees, "a binary, b binary")


def connected(links: DataFrame) -> DataFrame:
    """`node` and the least `root` that it is connected to, from links `a`, `b`.

    Each turn ties every node's neighbours to the least of them, first the larger
    ones, then the smaller, until only stars are left; long chains shrink by half."""
    stars = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "stars")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = saved(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "stars")


def candidates(left: DataFrame, right: DataFrame, on: list[str], threshold: float, also: Column | None = None) -> DataFrame:
    """Pairs `a`, `b` of texts under a common node, with a `group` in which they met, but for those whose sizes or
    min-hashes are too far apart for this similarity. `also` may set a further
    condition on the columns of both; those of the second begin with `other_`."""
    share = (1 - threshold) * 15 / 16
    apart = int(SKETCHED * share + DEVIATIONS * (SKETCHED * share * (1 - share)) ** 0.5)

    def unlike(word: int) -> Column:
        """How many groups of four bits differ."""
        bits = F.get("bits", F.lit(word)).bitwiseXOR(F.get("other_bits", F.lit(word)))
        half = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(half.bitwiseOR(F.shiftrightunsigned(half, 2)).bitwiseAND(F.lit(EACH_FOURTH)))

    other = right.select(*on, *(F.col(name).alias(f"other_{name}") for name in right.columns if name not in on))
    near = reduce(add, map(unlike, range(SKETCHED // 16))) <= apart
    alike = F.least("size", "other_size") >= F.greatest("size", "other_size") * threshold - 1e-6
    return left.join(other, on).where((F.lit(True) if also is None else also) & alike & (F.col("words") < F.col("other_words")) & near).groupBy(
        F.col("words").alias("a"), F.col("other_words").alias("b")).agg(F.min(F.xxhash64(*on)).alias("group"))


def may_connect(threshold: float) -> Column:
    """Whether two texts have different roots and parities that a similar pair can
    have. No similar pair fails this."""
    differing = reduce(add, (F.bit_count(F.get("odd", F.lit(i)).bitwiseXOR(F.get("other_odd", F.lit(i)))) for i in range(PARITIES // 64)))
    most = (F.col("size") + F.col("other_size")) * ((1 - threshold) / (1 + threshold))
    return (F.col("root") != F.col("other_root")) & (differing <= most + 1e-6)


def checked(pairs: DataFrame, docs: DataFrame, texts: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("words")).distinct().join(texts.select("words", "doc_id"), "words").select(F.col("doc_id").alias(id_col))
    sets = saved(shingle_sets(docs.select(id_col, text_col).join(involved, id_col, "left_semi"), text_col), "shingle-sets")
    first, second = (sets.select(F.col("words").alias(name), F.col("shingles").alias(f"of_{name}")) for name in ("a", "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(first, "a").join(second, "b")
            .select("a", "b", "group", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
            .where(F.col("common") >= threshold * (F.col("total") - F.col("common"))).select("a", "b", "group").distinct())


def linked_copies(shingles: pa.ListArray, copies: np.ndarray, first: int, threshold: float) -> np.ndarray:
    """For each set, the copies of all sets that are similar to it: each of the
    `first` sets is compared with those after them, or with each other if there
    are none."""
    ends = shingles.offsets.to_numpy()
    ends, sizes = ends - ends[0], np.diff(ends)
    codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)[1]
    own, others = np.zeros(len(codes), bool), np.zeros(len(sizes), np.int64)
    for at in range(first):
        start = at + 1 if first == len(sizes) else first
        if start == len(sizes):
            break
        mine = codes[ends[at] : ends[at + 1]]
        own[mine] = True
        common = np.add.reduceat(own[codes[ends[start] :]], ends[start:-1] - ends[start], dtype=np.int64)
        own[mine] = False
        alike = common >= threshold * (sizes[at] + sizes[start:] - common)
        others[at] += copies[start:][alike].sum()
        others[start:] += alike * copies[at]
    return others


def family_degrees(families: DataFrame, docs: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """`words` and `others`, the documents with other words that are linked to a
    text, for all texts of `families`: `root`, `words`, `doc_id`, `copies`.

    A family is dealt into parts, and each two parts are compared by a task of
    their own. Only counts leave it, so a family's links never become rows."""
    members = docs.select(id_col, text_col).join(families.select(F.col("doc_id").alias(id_col)), id_col, "left_semi")
    sets = shingle_sets(members, text_col).dropDuplicates(["words"])
    parts = families.groupBy("root").agg(F.ceil(F.count("*") / PART).alias("parts"))
    dealt = families.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("words"), "parts")).join(sets, "words")
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "words", "copies", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("part").combine_chunks()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        first = int((table["part"].to_numpy() == low).sum())
        # Without texts in one of two parts there is nothing to compare.
        found = np.zeros(len(table), np.int64) if low != high and first in (0, len(table)) else linked_copies(
            table["shingles"].combine_chunks(), table["copies"].to_numpy(), first, threshold)
        return pa.table({"words": table["words"], "others": found})

    counts = paired.groupBy("root", "low", "high").applyInArrow(compare, "words binary, others bigint")
    return counts.groupBy("words").agg(F.sum("others").alias("others"))


def linked_texts(docs: DataFrame, texts: DataFrame, threshold: float, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links `a`, `b` between different texts, by their digests, the `root` of each
    linked `node`, and the `words` of texts of which not all links may be among
    these. `texts` has one row for each different text.

    A node's texts are compared with each other in blocks, dealt anew in each
    trie, so that a family of n texts costs some n comparisons, not n squared.
    That connects families; where a node still has texts of several roots, those
    whose parities allow a link are all compared, and no link between them is lost.
    Links within a root can be missing where a node has more than a block."""
    leaves = texts.select("words", "size", "bits", F.explode("nodes").alias("node"))
    sizes = leaves.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.pmod(F.xxhash64("node", "words"), F.ceil(F.col("n") / BLOCK))
    shared = saved(leaves.join(sizes, "node").withColumn("block", blocks), "shared-nodes")
    links = saved(checked(saved(candidates(shared, shared, ["node", "block"], threshold), "candidate-pairs"), docs, texts, threshold, id_col, text_col), "links")
    roots = connected(spanning(links))
    large = shared.where(F.col("n") > BLOCK).join(roots.withColumnRenamed("node", "words"), "words", "left").withColumn("root", F.coalesce("root", "words"))
    split = large.groupBy("node").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most").select("node")
    # A crowded node is dealt into parts, and each two of them meet in a group of their own.
    parts = F.ceil(F.col("n") / PART)
    dealt = large.join(split, "node").join(texts.select("words", "odd"), "words").withColumn("part", F.pmod(F.xxhash64("words"), parts))
    paired = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    apart = saved(paired.select("node", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "words", "size", "bits", "odd", "root"), "split-nodes")
    once = (F.col("part") != F.col("other_part")) | (F.col("low") == F.col("high"))
    rest = saved(candidates(apart, apart, ["node", "low", "high"], threshold, once & may_connect(threshold)), "candidate-pairs")
    crowded = shared.where(F.col("n") > BLOCK).select("words").distinct()
    if rest.isEmpty():
        return links.select("a", "b"), roots, crowded
    more = saved(checked(rest, docs, texts, threshold, id_col, text_col), "links")
    known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return links.unionByName(more).select("a", "b").distinct(), connected(known.unionByName(spanning(more))), crowded


def grouped(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `raw`, `class_id`, `n_links` of the documents that have words."""
    signs = saved(signed(docs, prefix_length(threshold, recall), id_col, text_col), "signatures")
    texts = saved(signs.groupBy("words", "size", "nodes", "bits", "odd").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "texts")
    links, roots, crowded = linked_texts(docs, texts, threshold, id_col, text_col)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = both.join(texts.select(F.col("words").alias("b"), "copies"), "b").groupBy(F.col("a").alias("words")).agg(F.sum("copies").alias("others"))
    rooted = roots.select(F.col("node").alias("words"), "root").unionByName(roots.select(F.col("root").alias("words"), "root").distinct())
    members = rooted.join(texts.select("words", "doc_id", "copies"), "words")
    large = members.join(crowded, "words", "left_semi").select("root").distinct()
    families = saved(members.join(large, "root", "left_semi"), "families")
    if not families.isEmpty():
        degrees = degrees.join(families, "words", "left_anti").unionByName(family_degrees(families, docs, threshold, id_col, text_col))
    linked = (texts.select("words", "doc_id", "copies").join(degrees, "words", "left").where("copies > 1 or others is not null")
              .join(roots.withColumnRenamed("node", "words"), "words", "left").withColumn("root", F.coalesce("root", "words")))
    classes = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = linked.join(classes, "root").select("words", "class_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signs.select("doc_id", "raw", "words").join(known, "words", "left").select(
        "doc_id", "raw", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: `doc_id`, `class_id` (the least id of all documents that
    links lead to), `n_links` (documents linked to it, copies included).

    Texts without words are like no other and have no links. Repeated rows are
    copies of each other. An empty table gives no rows.
    """
    found = grouped(docs, id_col=id_col, text_col=text_col, **options).drop("raw")
    wordless = docs.where(F.coalesce(F.regexp_like(text_col, F.lit(r"[0-9A-Za-z\u0080-\x{10FFFF}]")), F.lit(False)) == F.lit(False))
    own = F.col(id_col).cast("long")
    return found.unionByName(wordless.select(own.alias("doc_id"), own.alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, in all their columns, without those that have a near
    duplicate of a smaller id in their class; rows that repeat an id and its text
    stay once. Documents without words all stay."""
    found = grouped(docs, id_col=id_col, text_col=text_col, **options)
    gone = found.where("doc_id != class_id").select("doc_id", "raw").distinct()
    same = (docs[id_col].cast("long") == gone["doc_id"]) & (F.xxhash64(docs[text_col]) == gone["raw"])
    return docs.join(gone, same, "left_anti").dropDuplicates([id_col, text_col])
