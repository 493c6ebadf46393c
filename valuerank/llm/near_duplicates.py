"""Near-duplicate detection using MinHash LSH with tensored banding, verified on full shingle sets.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compute several small collections of MinHash values per representative. Each pair of collections forms the key
   of one hash table.
3. Compare each document with the bucket leader it collides with in the most tables. This connects a cluster of
   near duplicates with one comparison per member.
4. Resolve buckets that still span multiple components exactly: compare the pair directly for buckets of size two,
   and use cross-component prefix filtering against blocks of documents for larger ones. Bucket sizes are not
   capped, and no bucket is expanded into all of its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from valuerank.llm.batches import list_array, map_texts, splitmix64_mix, struct_array
from valuerank.llm.components import find_connected_components, orient_edges, relabel
from valuerank.llm.jaccard import JaccardThreshold, with_other_prefix
from valuerank.llm.set_blocks import assign_blocks, link_similar_sets
from valuerank.llm.shingles import hash_shingles, shingle_set
from valuerank.llm.tables import (
    pack_rows,
    read_corpus_table,
    unpack_rows,
    text_variant_key,
)
from valuerank.operators.joins import join_dimension
from valuerank.scratch import Workspace, materialize

_SIGNATURE_SCHEMA = "size bigint, digest binary, halves array<bigint>"


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters (Andoni and Indyk, "Efficient algorithms for substring near neighbor").

    The defaults build 190 hash tables, each keyed by four MinHash values, from 40 hashes instead of 760. The false
    negative rate is two per million pairs at similarity 0.75, and lower at higher similarities.
    """

    shingle_words: int = 5
    collections: int = 20
    hashes_per_collection: int = 2
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair matches in fewer than two collections and so shares no bucket."""
        p_mismatch = 1 - similarity**self.hashes_per_collection
        return p_mismatch**self.collections + self.collections * (
            1 - p_mismatch
        ) * p_mismatch ** (self.collections - 1)

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, shingle set digest and one half of a bucket key per collection."""
        shingles, offsets = hash_shingles(texts, self.shingle_words)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        shape = self.collections, self.hashes_per_collection
        multipliers = np.random.default_rng(self.seed).integers(
            2**64, size=shape, dtype=np.uint64
        ) | np.uint64(1)
        half_keys = np.zeros((len(texts), self.collections), np.uint64)
        for column in multipliers.T:
            min_hashes = np.column_stack(
                [np.minimum.reduceat(shingles * factor, starts) for factor in column]
            )
            half_keys[sizes > 0] = splitmix64_mix(half_keys[sizes > 0] + min_hashes)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        return struct_array(
            size=sizes,
            digest=pa.array(digests, pa.binary()),
            halves=list_array(
                half_keys.view(np.int64).ravel(),
                np.arange(len(texts) + 1) * self.collections,
            ),
        )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def group_near_duplicates(
    documents: DataFrame, percent: int = 75, banding: Banding = Banding()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``kept`` per ``doc_id``.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``percent``. Null texts
    and texts without words never match. Rows with the same id are treated as one document; if their texts differ,
    the text with the smallest hash is used. Rows with a null id are excluded. Other columns are ignored.
    """
    return _find_groups(documents, JaccardThreshold(percent), banding).drop("variant")


def drop_near_duplicates(
    documents: DataFrame, percent: int = 75, banding: Banding = Banding()
) -> DataFrame:
    """Keep one full row per group from ``group_near_duplicates``, plus all rows with a null id."""
    representatives = _find_groups(
        documents, JaccardThreshold(percent), banding
    ).filter("kept")
    retained = pack_rows(documents, "doc_id", text_variant_key()).join(
        representatives, ["doc_id", "variant"], "left_semi"
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id", "variant").orderBy(
            xxhash64(col("row").cast("string"))
        )
    )
    deduplicated = unpack_rows(
        retained.withColumn("turn", row_num).filter("turn = 1"), {}
    )
    return deduplicated.union(documents.filter(isnull("doc_id")))


def _find_groups(
    documents: DataFrame, threshold: JaccardThreshold, banding: Banding
) -> DataFrame:
    texts = documents.filter(isnotnull("doc_id")).select(
        col("doc_id").alias("id"), text_variant_key(), "text"
    )
    with Workspace(documents.sparkSession) as space:
        signatures = texts.select(
            "id",
            "variant",
            map_texts("text", banding.signatures, _SIGNATURE_SCHEMA).alias("signature"),
        )
        signatures = space.save(
            _min_row_per_key(signatures.select("id", "variant", "signature.*"), "id")
        )
        representatives = space.save(
            _min_row_per_key(signatures.filter("size > 0"), "digest")
        )
        members = _build_lsh_buckets(representatives, space)
        candidate_texts = texts.join(
            representatives.join(members, "id", "left_semi"),
            ["id", "variant"],
            "left_semi",
        )
        elements = shingle_set("text", banding.shingle_words).alias("elements")
        sets = candidate_texts.dropDuplicates(["id", "variant"]).select("id", elements)
        sets = space.save(sets.withColumn("size", F.size("elements")))

        top_pairs = space.save(_top_candidate_pairs(members))
        labels = find_connected_components(threshold.verify(top_pairs, sets), space)
        remaining_pairs = _remaining_candidate_pairs(
            members, sets, labels, threshold, space
        ).subtract(orient_edges(top_pairs))
        labels = find_connected_components(
            space.save(threshold.verify(space.save(remaining_pairs), sets)),
            space,
            labels,
        )

        by_digest = space.save(
            relabel(
                representatives.select("digest", col("id").alias("component")),
                "component",
                labels,
            )
        )
        component = coalesce("component", "id")
        return materialize(
            join_dimension(
                signatures.drop("halves"), by_digest, ["digest"], "left"
            ).select(
                col("id").alias("doc_id"),
                col("size").alias("n_shingles"),
                component.alias("component_id"),
                (component == col("id")).alias("kept"),
                "variant",
            )
        )


def _min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name != key))
    return (
        df.groupBy(key).agg(F.min(value_struct).alias("least")).select(key, "least.*")
    )


def _build_lsh_buckets(representatives: DataFrame, space: Workspace) -> DataFrame:
    """Return ``id``, ``bucket`` and ``leader`` for each member of a bucket with multiple documents.

    Bucket keys can collide only if both half keys do, so full keys are never generated for most documents. The
    leader is the member with the most frequent half keys, which in a cluster of edited copies is the original.
    """
    half_keys = representatives.select("id", explode("halves").alias("half"))
    shared_half_keys = space.save(half_keys.groupBy("half").count().filter("count > 1"))
    per_document = join_dimension(half_keys, shared_half_keys, ["half"]).groupBy("id")
    leader_score = F.sum("count") + F.hash("id") / 2**33
    doc_keys = space.save(
        per_document.agg(
            sort_array(collect_list("half")).alias("halves"),
            leader_score.alias("reach"),
        )
    )
    entries = (
        doc_keys.select("*", posexplode("halves").alias("earlier", "second"))
        .withColumn("first", explode(F.slice("halves", 1, col("earlier"))))
        .select("id", "reach", xxhash64("first", "second").alias("bucket"))
    )
    buckets = entries.groupBy("bucket").agg(
        max_by("id", "reach").alias("leader"), count("*").alias("count")
    )
    return space.save(
        join_dimension(
            entries.drop("reach"),
            space.save(buckets.filter("count > 1").drop("count")),
            ["bucket"],
        )
    )


def _top_candidate_pairs(members: DataFrame) -> DataFrame:
    collisions = (
        members.filter(col("id") != col("leader")).groupBy("id", "leader").count()
    )
    return collisions.groupBy("id").agg(
        min_by("leader", struct(-col("count"), "leader")).alias("other_id")
    )


def _remaining_candidate_pairs(
    members: DataFrame,
    sets: DataFrame,
    labels: DataFrame,
    threshold: JaccardThreshold,
    space: Workspace,
) -> DataFrame:
    """Return enough candidate pairs to connect all similar documents that share a bucket but not yet a component."""
    labelled = space.save(
        relabel(
            members.select("bucket", "id", col("id").alias("component")),
            "component",
            labels,
        )
    )
    mixed_buckets = space.save(
        labelled.groupBy("bucket")
        .agg(
            F.max("id").alias("id"),
            F.min("id").alias("other_id"),
            count("*").alias("count"),
            (F.min("component") != F.max("component")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    large_bucket_members = join_dimension(
        labelled,
        mixed_buckets.filter("count > 2").select("bucket"),
        ["bucket"],
        "left_semi",
    )
    candidate_sets = space.save(
        sets.join(large_bucket_members.select("id", "component").distinct(), "id")
    )
    direct_pairs = mixed_buckets.filter("count = 2").select("id", "other_id")
    return direct_pairs.unionByName(
        orient_edges(_pairs_between_components(candidate_sets, threshold, space))
    ).distinct()


def _pairs_between_components(
    crowd: DataFrame, threshold: JaccardThreshold, space: Workspace
) -> DataFrame:
    """Find cross-component pairs by prefix filtering, ordering single-component shingles first, then rarest first.

    Documents that collided only because of a common passage share no prefix shingle and are pruned here. Edited
    copies of one text share many, so the prefix index points to blocks of similar documents, not individual ones.
    """
    postings = crowd.select(
        "id", "component", "size", explode("elements").alias("shingle")
    )
    spans_components = (F.min("component") != F.max("component")).alias("is_shared")
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("holders"), spans_components
    )
    shared = join_dimension(
        postings,
        space.save(doc_freqs.filter("is_shared").drop("is_shared")),
        ["shingle"],
    )
    size, position = col("size"), col("position")
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), "shingle")
    ordered = shared.withColumns(
        {
            "position": size - row_number().over(frequency_window),
            "commonest": first(struct("holders", "shingle")).over(frequency_window),
        }
    )
    prefixes = space.save(
        ordered.drop("holders").filter(position < threshold.prefix_length(size))
    )

    index_prefixes = prefixes.filter(position < threshold.prefix_length_for(size, size))
    sort_cols = ["commonest", "component"]
    blocks = assign_blocks(
        index_prefixes.select("id", "size", *sort_cols).distinct(), sort_cols
    )
    only_component = when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("only_component")
    index = (
        index_prefixes.join(blocks, "id")
        .groupBy("shingle", "block")
        .agg(only_component, F.min(size).alias("least"))
    )
    probes = (
        prefixes.join(index, "shingle")
        .filter(~col("component").eqNullSafe(col("only_component")))
        .filter(
            (col("least") <= size)
            & threshold.reached(size - position, size, col("least"))
        )
    )
    return link_similar_sets(
        blocks, probes.select("id", "block").distinct(), crowd, threshold
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(w) - 4, 1))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
