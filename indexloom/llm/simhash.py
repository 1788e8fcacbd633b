"""SimHash near-deduplication: transitively cluster documents whose fingerprints are within a small Hamming distance.

Fingerprints within distance d match on at least one of d + 1 bit bands, so replicating each distinct
fingerprint to d + 1 shards ensures that no match is missed. Each shard is sorted by Gray rank and split into
pages of bounded size. Index levels above the pages are DataFrames, used to prune distant page pairs; levels
below are handled by `gray_index`. Each page pair emits a spanning forest rather than all of its edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from indexloom.llm.arrays import offsets, split_by_weight
from indexloom.llm.gray_index import GrayIndex
from indexloom.llm.rows import row_key, select_rows_by_key
from indexloom.llm.text import text_or_empty
from indexloom.operators.graph import connected_components
from indexloom.operators.ordering import number_rows_within
from indexloom.operators.skew import lookup_join, ensure_parallelism
from indexloom.storage.scratch import materialize, materialize_with_metric

PAGE_SIZE = 1 << 16
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_FINGERPRINTS_PER_INDEX = 1 << 14
# Each index node above the page level has four children.
_FANOUT_BITS = 2


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (signed `simhash`) and `component_id`, the smallest id in the connected component.

    Two fingerprints match if their Hamming distance is at most `max_distance`. A task holds two pages of
    `page_size` fingerprints at a time; `page_size` does not affect the result.

    Null, empty or whitespace-only text has fingerprint zero, which is matched normally. Repeated rows are
    treated as ordinary duplicates. Rows with a null id are also matched, and a component with only null ids
    has a null `component_id`. Empty input returns no rows.
    """
    components = _cluster_documents(docs, shingle_words, max_distance, page_size)
    return components.select(
        "row_key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, preserving all columns."""
    retained_keys = (
        _cluster_documents(docs, shingle_words, max_distance, page_size)
        .filter("row_key = first")
        .select("row_key")
    )
    return select_rows_by_key(
        docs, row_key("text"), retained_keys.distinct().withColumn("copies", lit(1))
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash: the bits set in over half of the shingle hashes (XXH64, seed 42), counting repeats.

    A shingle is `shingle_words` ASCII-lowercased words joined by spaces, or all words if the text has fewer.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build edges (`a`, `b`) over distinct `fingerprint` values that preserve the full similarity graph's connectivity."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    pages, max_page_id = _build_pages(fingerprints, max_distance, page_size)
    comparisons = pages.select(array("members").alias("pages"))
    if max_page_id:
        members = pages.select("shard", "node", "members")
        pairs = _join_pair_nodes(
            _find_candidate_page_pairs(pages, max_page_id, max_distance), members
        )
        comparisons = comparisons.union(pairs.select(array("members_a", "members_b")))
    return comparisons.mapInArrow(
        partial(_find_page_edges, max_distance=max_distance), "a bigint, b bigint"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return `row_key`, `fingerprint` and `first`, the smallest row key in the connected component."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = ensure_parallelism(docs.select("doc_id", "text"), "doc_id").select(
        row_key("text"), text_or_empty().cast("binary")
    )
    schema = texts.select("row_key", lit(0).cast("long").alias("fingerprint")).schema
    fingerprinted = materialize(
        texts.mapInArrow(
            partial(_fingerprint_texts, shingle_words=shingle_words), schema
        )
    )
    edges = build_similarity_edges(
        materialize(fingerprinted.select("fingerprint").distinct()),
        max_distance,
        page_size,
    )
    roots = materialize(connected_components(edges).toDF("fingerprint", "root"))
    clustered = lookup_join(
        fingerprinted, roots, "fingerprint", "left", spread_by="row_key"
    )
    clustered = materialize(
        clustered.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = (
        clustered.groupBy("root")
        .agg(F.min("row_key").alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    joined = lookup_join(
        clustered, materialize(groups.drop("size")), "root", "left", spread_by="row_key"
    )
    return joined.select(
        "row_key", "fingerprint", coalesce("first", "row_key").alias("first")
    )


def _fingerprint_texts(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for keys, texts in (batch.columns for batch in batches):
        fingerprints = np.fromiter(
            (simhash(text.as_py(), shingle_words) for text in texts),
            np.uint64,
            len(texts),
        )
        yield pa.record_batch(
            {"row_key": keys, "fingerprint": fingerprints.view(np.int64)}
        )


def _build_pages(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> tuple[DataFrame, int]:
    """Return the pages of all shards, with the per-shard page id in `node`, and the maximum page id."""
    band_bounds = [64 * band // (max_distance + 1) for band in range(max_distance + 2)]
    shard_keys = [
        xxhash64(
            lit(start),
            shiftrightunsigned(shiftleft("fingerprint", start), 64 - (end - start)),
        )
        for start, end in zip(band_bounds, band_bounds[1:], strict=False)
    ]
    ranked = fingerprints.select("fingerprint", col("fingerprint").alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    # Flip the sign bit so that ranks sort as unsigned integers.
    ranked = ranked.withColumn("rank", col("rank").bitwiseXOR(-(1 << 63)))
    numbered = number_rows_within(
        ranked.withColumn("shard", explode(array(*shard_keys))),
        "shard",
        ["rank"],
        "place",
    )
    pages = numbered.groupBy(
        "shard", expr(f"(place - 1) div {page_size}").alias("node")
    ).agg(
        collect_list("fingerprint").alias("members"),
        bit_and("fingerprint").alias("set_in_all"),
        bit_or("fingerprint").alias("set_in_any"),
    )
    return materialize_with_metric(pages, F.max("node"))


def _find_candidate_page_pairs(
    pages: DataFrame, max_page_id: int, max_distance: int
) -> DataFrame:
    """Find page pairs `a` < `b` per `shard` by traversing its index top-down, pruning on a Hamming distance lower bound."""
    children = sequence(lit(0), lit((1 << _FANOUT_BITS) - 1))
    min_distance = expr(
        "bit_count(set_in_all_a & ~set_in_any_b | set_in_all_b & ~set_in_any_a)"
    )
    root = lit(0).cast("long")
    pairs = pages.filter("node = 1").select("shard", root.alias("a"), root.alias("b"))
    for shift in reversed(range(0, max_page_id.bit_length(), _FANOUT_BITS)):
        nodes = pages.groupBy("shard", shiftright("node", shift).alias("node")).agg(
            bit_and("set_in_all").alias("set_in_all"),
            bit_or("set_in_any").alias("set_in_any"),
        )
        for side in "ab":
            expanded = pairs.withColumn("child", explode(children))
            pairs = expanded.withColumn(
                side, shiftleft(side, _FANOUT_BITS) + col("child")
            ).drop("child")
        candidates = _join_pair_nodes(pairs.filter("a <= b"), nodes).filter(
            min_distance <= max_distance
        )
        pairs = materialize(candidates.select("shard", "a", "b"))
    return pairs.filter("a < b")


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join `nodes` to both sides of each pair, suffixing the columns after `shard` and `node` with `_a` and `_b`."""
    for side in "ab":
        renamed = nodes.toDF(
            "shard", side, *[f"{name}_{side}" for name in nodes.columns[2:]]
        )
        pairs = pairs.join(renamed, ["shard", side])
    return pairs


def _find_page_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges by probing each row's last page with the fingerprints of its first page."""
    for batch in batches:
        page_offsets = offsets(pc.list_value_length(batch["pages"]).to_numpy())
        pages = batch["pages"].flatten()
        member_offsets = offsets(pc.list_value_length(pages).to_numpy())
        members = pages.flatten().to_numpy().view(np.uint64)
        for start, end in split_by_weight(
            np.diff(member_offsets[page_offsets]), _FINGERPRINTS_PER_INDEX
        ):
            page_bounds = member_offsets[page_offsets[start] : page_offsets[end] + 1]
            index = GrayIndex(
                members[page_bounds[0] : page_bounds[-1]], np.diff(page_bounds)
            )
            local_page_offsets = page_offsets[start : end + 1] - page_offsets[start]
            targets = index.connect(
                local_page_offsets[:-1], local_page_offsets[1:] - 1, max_distance
            )
            edges = np.stack([index.fingerprints, targets])[
                :, targets != index.fingerprints
            ].astype(np.int64)
            yield pa.record_batch({"a": edges[0].copy(), "b": edges[1].copy()})
