"""Near-duplicate clustering using SimHash fingerprints and a binary trie self-join.

The join traverses pairs of trie nodes, tracks the Hamming distance between their paths, and prunes a pair as soon
as it exceeds the maximum distance. Fingerprint sets too large for one trie are first partitioned into overlapping
cells so that every near-duplicate pair shares a cell. Each cell is then assigned to a single trie.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    lower,
    lpad,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from gripewatch.llm.batches import slice_udf, starts_run, to_utf8_bytes
from gripewatch.llm.documents import (
    DOC_KEY,
    with_doc_key,
    text_or_empty,
    restore_columns_with_results,
)
from gripewatch.operators.components import connected_components, union_trees
from gripewatch.operators.joins import salted_join
from gripewatch.operators.ranking import top_per_group
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
LEAVES_PER_TRIE = 8_192

_BITS = 64
_PAIRS_PER_STEP = 1 << 16
_SHINGLES_PER_STEP = 1 << 16


def mark_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add `fingerprint`, as 16 hexadecimal digits, and `component_id` to every document.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `component_id` is the smallest
    `doc_id` in the document's connected component, and is null only if all ids in it are null. Texts without words
    have fingerprint zero and are linked as usual. See `documents` for other edge cases.
    """
    keyed_docs = with_doc_key(docs)
    clusters = _assign_clusters(keyed_docs, shingle_words, max_distance)
    return restore_columns_with_results(
        keyed_docs.join(clusters, DOC_KEY),
        docs,
        fingerprint=lower(lpad(F.hex("bits"), _BITS // 4, "0")),
        component_id=col("leader.doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row for the earliest document in each `mark_near_copies` cluster, with only the input columns."""
    keyed_docs = with_doc_key(docs)
    fingerprints = _compute_fingerprints(keyed_docs, shingle_words)
    representatives = _select_representatives(
        _find_components(fingerprints, max_distance)
    ).select(*(f"leader.{name}" for name in DOC_KEY))
    return restore_columns_with_results(
        top_per_group(keyed_docs, DOC_KEY, ["doc_no"], 1).join(
            representatives, DOC_KEY, "left_semi"
        ),
        docs,
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if more than half of the shingles' XXH64 hashes set it.

    A-Z are lowercased and words are split on ASCII whitespace. A text with too few words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    leaves_per_trie: int = LEAVES_PER_TRIE,
) -> DataFrame:
    """Return edges (`a`, `b`) that span each near-duplicate component of the distinct fingerprints in `bits`."""
    ship_package(fingerprints.sparkSession)

    def build_spanning_forest(trie: pa.Table) -> pa.Table:
        leaves = np.unique(trie["bits"].to_numpy().view(np.uint64))
        roots = np.arange(len(leaves))
        for edges in find_near_pairs(leaves, max_distance):
            roots = union_trees(roots, edges)
        leaves = leaves.view(np.int64)
        non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
        return pa.table({"a": leaves[roots[non_roots]], "b": leaves[non_roots]})

    tries = partition_into_tries(fingerprints, max_distance, leaves_per_trie)
    return (
        tries.groupBy("trie")
        .applyInArrow(build_spanning_forest, "a long, b long")
        .distinct()
    )


def partition_into_tries(
    fingerprints: DataFrame, max_distance: int, leaves_per_trie: int
) -> DataFrame:
    """Assign one or more `trie` ids to each distinct fingerprint in `bits` so that near duplicates share a trie.

    Every trie requires traversing all 64 levels regardless of its size, and repeated splitting produces many tiny
    cells. Cells are therefore hash-partitioned into tries that are a quarter full on average.
    """
    cells = _partition_into_cells(
        fingerprints.select("bits"), max_distance, leaves_per_trie
    )
    n_tries = 4 * cells.count() // leaves_per_trie + 1
    return cells.select(
        "bits", pmod(xxhash64("mask", "value"), lit(n_tries)).alias("trie")
    )


def find_near_pairs(leaves: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Self-join the trie of sorted, distinct fingerprints. Yield pairs within `max_distance` as (2, n) index arrays."""
    # A node is a range of leaves with a common prefix, identified by the index of its first leaf.
    children = [_children(leaves, depth) for depth in range(_BITS)]
    root = np.zeros(1, np.int32)
    stack = [(0, root, root, np.zeros(1, np.int8))]
    while stack:
        depth, a, b, distances = stack.pop()
        if depth == _BITS:
            yield np.stack([a, b])[:, a != b]
            continue
        children_a = children[depth][:, a]
        children_b = children[depth][:, b]
        may_differ = distances < max_distance
        pairs = []
        # When a node is paired with itself, skip (1, 0) because it mirrors (0, 1).
        for bit_a, bit_b, allowed in (
            (0, 0, True),
            (1, 1, True),
            (0, 1, may_differ),
            (1, 0, may_differ & (a != b)),
        ):
            valid = np.flatnonzero(
                (children_a[bit_a] >= 0) & (children_b[bit_b] >= 0) & allowed
            )
            pairs.append(
                (
                    children_a[bit_a][valid],
                    children_b[bit_b][valid],
                    distances[valid] + (bit_a != bit_b),
                )
            )
        a, b, distances = map(np.concatenate, zip(*pairs, strict=True))
        for start in range(0, len(a), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            stack.append((depth + 1, a[chunk], b[chunk], distances[chunk]))


def _children(leaves: np.ndarray, depth: int) -> np.ndarray:
    """Return the children for bits 0 and 1 of each node at `depth`, with -1 for a missing child."""
    prefixes = leaves >> (_BITS - 1 - depth)
    nodes = np.flatnonzero(starts_run(prefixes))
    is_first_child = starts_run(prefixes[nodes] >> 1)
    parents = nodes[is_first_child][np.cumsum(is_first_child) - 1]
    children = np.full((2, len(leaves)), -1, np.int32)
    children[prefixes[nodes] & 1, parents] = nodes
    return children


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, leaves_per_trie: int
) -> DataFrame:
    """Partition fingerprints into overlapping cells whose members have the same `value` under the cell's `mask`.

    Two near-duplicate fingerprints match in at least one of any `max_distance` + 1 disjoint bit blocks, so oversized
    cells are repeatedly split on each of that many blocks. Because fingerprints are distinct, a cell with few
    unmasked bits is necessarily small.
    """
    n_blocks = max_distance + 1
    n_fingerprints = fingerprints.count()
    cells = fingerprints.withColumns(
        {"mask": lit(0).cast("long"), "value": lit(0).cast("long")}
    )
    if n_fingerprints <= leaves_per_trie:
        return cells
    pending = cells.withColumn("n", lit(n_fingerprints))
    completed = []
    while True:
        cells = materialize(_split_cells(pending, n_blocks, leaves_per_trie))
        cell_sizes = cells.groupBy("mask", "value").agg(count("*").alias("n"))
        oversized = cell_sizes.filter(
            (col("n") > leaves_per_trie) & (_BITS - bit_count("mask") >= n_blocks)
        )
        oversized = materialize(
            oversized.select(struct("mask", "value").alias("cell"), "n")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, cells)
        keyed_cells = cells.withColumn("cell", struct("mask", "value"))
        joined = salted_join(
            keyed_cells,
            oversized,
            "cell",
            sizes=oversized,
            spread_by="bits",
            how="left",
        )
        completed.append(joined.filter(col("n").isNull()).select(cells.columns))
        pending = joined.filter(col("n").isNotNull())


def _split_cells(
    oversized_cells: DataFrame, n_blocks: int, leaves_per_trie: int
) -> DataFrame:
    """Split cells of size `n`, emitting each fingerprint once for each of `n_blocks` blocks of unmasked bits."""
    # Target 1/16 of a trie's capacity, assuming uniform bits. Previously split cells are dense and need wider blocks.
    target_width = ceil(log2(col("n") / leaves_per_trie * 16)) + bit_count("mask")
    width = least(target_width, floor((_BITS - bit_count("mask")) / n_blocks)).cast(
        "int"
    )
    all_bits = array(
        *(shiftleft(lit(1).cast("long"), bit) for bit in reversed(range(_BITS)))
    )
    unmasked_bits = F.filter(all_bits, lambda bit: col("mask").bitwiseAND(bit) == 0)
    masks = (
        aggregate(
            F.slice(unmasked_bits, block * width + 1, width),
            "mask",
            lambda mask, bit: mask.bitwiseOR(bit),
        )
        for block in range(n_blocks)
    )
    subcells = oversized_cells.select("bits", explode(array(*masks)).alias("mask"))
    return subcells.withColumn("value", col("bits").bitwiseAND(col("mask"))).distinct()


def _compute_fingerprints(keyed_docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = slice_udf(
        keyed_docs.sparkSession, partial(_simhash_batch, shingle_words), "long"
    )
    return materialize(
        keyed_docs.select(
            *DOC_KEY, "doc_id", simhash_udf(text_or_empty()).alias("bits")
        ).distinct()
    )


def _simhash_batch(shingle_words: int, texts: pa.Array) -> list[int]:
    return [simhash(text, shingle_words) for text in to_utf8_bytes(texts)]


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its document count `n`, `earliest` document and connected `component`."""
    earliest = F.min(struct(*DOC_KEY, "doc_id")).alias("earliest")
    nodes = materialize(
        fingerprints.groupBy("bits").agg(count("*").alias("n"), earliest)
    )
    components = connected_components(
        link_fingerprints(nodes, max_distance).withColumn("scope", lit(0))
    )
    labelled = nodes.join(components.withColumnRenamed("node", "bits"), "bits", "left")
    return labelled.withColumn("component", coalesce("component", "bits"))


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.min("earliest").alias("leader"))


def _assign_clusters(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's fingerprint (`bits`) and cluster representative (`leader`)."""
    fingerprints = _compute_fingerprints(keyed_docs, shingle_words)
    components = materialize(_find_components(fingerprints, max_distance))
    assignments = salted_join(
        components, _select_representatives(components), "component", spread_by="bits"
    ).select("bits", "leader")
    return salted_join(
        fingerprints.drop("doc_id"),
        assignments,
        "bits",
        sizes=components,
        spread_by="doc_no",
    )
