"""Near-duplicate groups from SimHash fingerprints, found by ball hashing.

Two 64-bit fingerprints are linked if they differ in at most three bits. Comparing all pairs is out
of the question, so each fingerprint emits every variant within half that distance, and linked
fingerprints meet in a common variant. Half of three is one and a half: with one bit flipped on
either side only distances up to two meet. The bits are therefore cut into three blocks, and each
block in turn is left out of the variants. Of three differing bits at least one lies in some
block, which leaves two outside it, one flip from either side. This takes 131 variants per
fingerprint instead of the 2,081 that two flips of the whole fingerprint take.

Only distinct fingerprints take part, so exact copies never meet in a group. Fingerprints that
share a variant are compared, and only links enough to connect them are emitted, never all pairs.

Defined results for odd rows: a null text, or one without words, has fingerprint zero and links
like any other; a component's id is its smallest id that is not null, or null if it has none;
repeated rows are kept, each with its component.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from postlens.llm.tables import free_name
from postlens.operators.bits import KeyBits
from postlens.operators.graph import connected_components

BITS = 64
BLOCKS = ((0, 22), (22, 43), (43, 64))
SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased, words are runs without ASCII white space, shingles are joined by a space
    and hashed with XXH64 (seed 42). A bit is set if more than half of the hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    first = min(shingle, len(words)) - 1
    stops = (ends[first:] - 1).tolist()
    starts = [0, *ends[:len(stops) - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)),
                         dtype="<u8", count=len(stops))
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), SLICE):
        part = hashes[i:i + SLICE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series, shingle: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t, n) for t, n in zip(texts, shingle, strict=True)],
                     dtype="int64")


def _variant_masks() -> list[tuple[int, int]]:
    """(kept bits, flipped bits) per variant; a left-out block holds its own number instead."""
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    masks = []
    for number, (low, high) in enumerate(BLOCKS):
        keep = ((1 << BITS) - 1) ^ (((1 << (high - low)) - 1) << low)
        tag = number << low
        flips = [0] + [1 << i for i in range(BITS) if not low <= i < high]
        masks += [(signed(keep), signed(tag ^ f)) for f in flips]
    return masks


def _differing(a: np.ndarray, b) -> np.ndarray:
    """Number of differing bits; as unsigned numbers, since NumPy counts an absolute value's."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _link_run(fps: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect one group's fingerprints wherever a chain of close ones does."""
    links, rest = [], fps
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            seed = queue.pop()
            near = _differing(rest, seed) <= distance
            found = rest[near]
            links += [(int(seed), int(x)) for x in found]
            queue += list(found)
            rest = rest[~near]
    return links


def _link_groups(distance: int):
    def close(keys: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
        same = keys[1:] == keys[:-1]
        near = _differing(fps[1:], fps[:-1]) <= distance
        src, dst = [fps[:-1][same & near]], [fps[1:][same & near]]
        # neighbours in a group that are not close themselves may be close to others in it
        for key in np.unique(keys[1:][same & ~near]):
            a, b = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
            if b - a > 2:
                links = np.array(_link_run(fps[a:b], distance), dtype=np.int64).reshape(-1, 2)
                src.append(links[:, 0])
                dst.append(links[:, 1])
        return pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = fps = np.empty(0, dtype=np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["variant"].to_numpy()])
            fps = np.concatenate([fps, batch["fp"].to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield close(keys[:whole], fps[:whole])  # the last group may go on in the next batch
            keys, fps = keys[whole:], fps[whole:]
        yield close(keys, fps)

    return link


def fingerprint_links(fps: DataFrame, distance: int = 3) -> DataFrame:
    """(src, dst) links that connect distinct fingerprints (column ``fp``) within ``distance``.

    Distances up to three are found.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3 bits")
    masks = F.array(*[F.struct(F.lit(k).cast("long").alias("keep"),
                               F.lit(x).cast("long").alias("flip")) for k, x in _variant_masks()])
    variants = (fps.select("fp", F.explode(masks).alias("m"))
                .select(F.col("fp").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip"))
                        .alias("variant"), "fp"))
    return (variants.repartition("variant").sortWithinPartitions("variant", "fp")
            .mapInPandas(_link_groups(distance), "src long, dst long").distinct())


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """(doc_id, fp, root, component_id) per row; ``root`` tells groups apart if ids repeat."""
    rows = docs.select("doc_id", _fingerprints("text", F.lit(shingle)).alias("fp")).checkpoint()
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes.select("fp"), distance))
    placed = (nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("component", "fp")))
    ids = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (rows.join(placed.join(ids, "root").select("fp", "root", "component_id"), "fp")
            .select("doc_id", "fp", "root", "component_id"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id reachable over links of at most ``distance`` bits.
    """
    return _grouped(docs, shingle, distance).drop("root")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns kept, that stand for their near-duplicate group.

    Each group keeps the row with its smallest id; of rows that repeat that id and text one stays.
    A row whose id is its own and that has no group passes through as it is. Only the others are
    shuffled, and fingerprinted once more to tell rows with one id apart.
    """
    grouped = _grouped(docs, shingle, distance).checkpoint()
    kept = (grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root", F.col("doc_id").alias("kept_id")).agg(F.min("fp").alias("kept_fp")))
    goes = ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    shared = (grouped.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max(goes).alias("goes"))
              .where((F.col("n") > 1) | F.col("goes")))
    in_question = KeyBits(shared, "doc_id").may_hold(F.col("doc_id"))

    fp = free_name(docs, "fp")
    marked = docs.where(in_question).withColumn(fp, _fingerprints("text", F.lit(shingle)))
    # A plain equality would have every text fingerprinted twice, first to leave out nulls.
    held = (marked.join(kept, marked["doc_id"].eqNullSafe(kept["kept_id"])
                        & marked[fp].eqNullSafe(kept["kept_fp"]), "left_semi")
            .dropDuplicates(["doc_id", fp]).drop(fp))
    return docs.where(~in_question).unionByName(held)
