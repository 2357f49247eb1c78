"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) indexed in BK-trees.

Probing every tree with every fingerprint would be quadratic. However, if the bits are split into
``radius + 2`` blocks, two fingerprints within the Hamming radius match on at least two blocks, so
each pair of blocks defines a *bucket* with its own tree. Oversized buckets are split on their
remaining bits in the same way, without losing any edges. Buckets are grouped into shards, and each
shard's trees are joined to its probes: by broadcast if their measured size allows, otherwise by shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)
from xxhash import xxh64_intdigest

from holdfast.errors import InvalidInputError
from holdfast.llm.bk_tree import Forest
from holdfast.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from holdfast.llm.documents import doc_id, row_key, filter_retained_documents
from holdfast.llm.tasks import Batches, map_batches, map_texts, prepare
from holdfast.operators.joins import lookup, salted_join
from holdfast.session import create_local_dataframe, stage_as_parquet

SHINGLE_SEED = 42

_FINGERPRINT_BITS = 64
_PROBE_BLOCKS_PER_SHARD = 4


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 2048,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    For each row, returns ``doc_id``, ``fingerprint`` (see :func:`fingerprint`), ``component_id``
    (the group's smallest id), ``kept`` (true for one row per group, which has that id) and ``row_key``.
    ``shard_size`` limits tree size and does not affect the result.

    Null and empty texts have fingerprint zero, which is matched like any other. Null ids sort last, and
    repeated rows count as duplicates. Empty input returns no rows, and other columns are ignored.
    """
    fingerprint_col = map_texts(
        docs.sparkSession,
        lambda texts: [fingerprint(text, shingle_words) for text in texts.to_pylist()],
        "long",
    )
    rows = docs.select(doc_id(), row_key(), fingerprint_col.alias("fingerprint"))
    rows = stage_as_parquet(rows.withColumn("row", monotonically_increasing_id()))
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key", "row")
    distinct = stage_as_parquet(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(
        link_fingerprints(distinct, max_distance, shard_size)
    ).toDF("fingerprint", "root")
    with_roots = stage_as_parquet(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    representatives = representatives.selectExpr(
        "root", "leader.doc_id AS component_id", "leader.row AS kept_row"
    )
    groups = salted_join(with_roots.drop("first"), representatives, "root").drop("root")
    grouped = salted_join(rows, groups, "fingerprint")
    return grouped.selectExpr(
        "doc_id", "fingerprint", "component_id", "row = kept_row AS kept", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per group from :func:`group_near_duplicates`."""
    return filter_retained_documents(
        docs, group_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all words of a shorter text; repeated shingles count each time.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def link_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return ``node, other`` edges between distinct fingerprints, with the connectivity of all pairs within ``radius``."""
    if not 0 <= radius <= _FINGERPRINT_BITS - 2:
        raise InvalidInputError(
            f"The distance must be from 0 to {_FINGERPRINT_BITS - 2} bits, not {radius}."
        )
    prepare(fingerprints.sparkSession)
    members = reduce(
        DataFrame.union, _iter_bucket_members(fingerprints, radius, shard_size)
    )
    members = members.withColumn(
        "shard", pmod("bucket", lit(members.count() // shard_size + 1))
    )

    def build_forest(shard: pa.Table) -> pa.Table:
        forest = Forest.grow(
            shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy()
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                **{name: [values] for name, values in forest._asdict().items()},
            }
        )

    def search_forests(batches: Batches) -> Batches:
        for batch in batches:
            for row, row_probes in enumerate(batch["probes"]):
                forest = Forest(
                    *(batch[name][row].values.to_numpy() for name in Forest._fields)
                )
                pairs = forest.search(
                    *(column.to_numpy() for column in row_probes.values.flatten()),
                    radius,
                )
                yield pa.record_batch(
                    list(contract_to_stars(*pairs)), ["node", "other"]
                )

    forest_schema = ", ".join(
        ["shard long", *(f"{name} array<long>" for name in Forest._fields)]
    )
    forests = stage_as_parquet(
        members.groupBy("shard").applyInArrow(build_forest, forest_schema)
    )
    blocks = members.groupBy(
        "shard",
        pmod(F.hash("fingerprint"), lit(_PROBE_BLOCKS_PER_SHARD)).alias("block"),
    )
    probes = blocks.agg(collect_list(struct("bucket", "fingerprint")).alias("probes"))
    return map_batches(
        lookup(probes, forests, "shard", "inner"), search_forests, EDGE_SCHEMA
    ).filter("node != other")


def _iter_bucket_members(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield ``bucket, fingerprint`` rows for buckets with at least two members, one DataFrame per split level.

    A bucket contains the fingerprints that match on the bits of a mask.
    """
    to_split = fingerprints.withColumn(
        "finer", lit(_refine_mask(0, radius, n_agreeing=2)).cast("array<long>")
    )
    while True:
        bucketed = to_split.select("fingerprint", explode("finer").alias("mask"))
        bucketed = bucketed.withColumn(
            "bucket", expr("xxhash64(mask, fingerprint & mask)")
        )
        bucket_sizes = bucketed.groupBy("bucket").count().filter("count > 1")
        candidates = stage_as_parquet(
            salted_join(bucketed, bucket_sizes, "bucket", "inner")
        )
        needs_split = (col("count") > max_bucket_size) & (
            _FINGERPRINT_BITS - bit_count("mask") > radius
        )
        yield candidates.filter(~needs_split).select("bucket", "fingerprint")
        masks = [
            row.mask
            for row in candidates.filter(needs_split)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks:
            return
        splits = [(mask, _refine_mask(mask, radius, n_agreeing=1)) for mask in masks]
        refined_masks = create_local_dataframe(
            fingerprints.sparkSession, splits, "mask long, finer array<long>"
        )
        to_split = lookup(candidates.filter(needs_split), refined_masks, "mask")


def _refine_mask(mask: int, radius: int, n_agreeing: int) -> list[int]:
    """Return extensions of ``mask`` such that fingerprints within ``radius`` that match on it match on at least one."""
    bits = np.left_shift(1, np.arange(_FINGERPRINT_BITS, dtype=np.int64))
    blocks = [
        int(block.sum())
        for block in np.array_split(bits[bits & mask == 0], radius + n_agreeing)
    ]
    return [mask | sum(selected) for selected in combinations(blocks, n_agreeing)]
